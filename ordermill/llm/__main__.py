"""The command line of the corpus jobs: ``python -m ordermill.llm JOB DATA_DIR``."""

from ordermill.cli import main
from ordermill.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs=JOBS)
