"""Command-line entry point for the corpus jobs: ``python -m tallyhouse.llm JOB``."""

import sys

from tallyhouse.cli import discover_jobs, main
from tallyhouse.llm import jobs

if __name__ == "__main__":
    sys.exit(main(jobs=discover_jobs(jobs)))
