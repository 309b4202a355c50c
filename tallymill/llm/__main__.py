"""Entry point for ``python -m tallymill.llm JOB ...``, which runs a built-in corpus job."""

from tallymill.cli import discover_jobs, main
from tallymill.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
