"""Run a corpus job: ``python -m frota.llm <job> --source ...``."""

from frota.cli import main
from frota.llm.jobs import JOB_GROUPS

if __name__ == "__main__":
    main(groups=JOB_GROUPS)
