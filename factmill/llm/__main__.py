"""Run one corpus job from the command line."""

from factmill.catalog import discover_jobs
from factmill.cli import main
from factmill.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
