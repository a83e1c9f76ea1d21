"""Run a corpus job: ``python -m doorknock.llm JOB DATA``."""

from doorknock.cli import main
from doorknock.jobs import discover_jobs
from doorknock.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
