"""Entry point for ``spark-submit``; takes the same arguments as ``python -m frota``."""

from frota.cli import main

if __name__ == "__main__":
    main()
