"""CLI entry point for corpus queries: ``python -m tidegauge.llm <query> --source <folder>``."""

import sys

from tidegauge.cli import main
from tidegauge.jobs import discover_jobs
from tidegauge.llm import queries

if __name__ == "__main__":
    sys.exit(main(jobs=discover_jobs(queries)))
