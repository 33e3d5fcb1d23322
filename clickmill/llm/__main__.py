"""Command line: ``python -m clickmill.llm JOB DATA_DIR [--out DIR] [--set NAME=VALUE ...]``."""

from clickmill.__main__ import main
from clickmill.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
