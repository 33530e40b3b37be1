"""Entry point for ``python -m frota``."""

from frota.cli import main

if __name__ == "__main__":
    main()
