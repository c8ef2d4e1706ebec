"""CLI entry point for text corpus jobs: ``python -m wellspark.llm <job> <source> [options]``."""

from wellspark.cli import discover_jobs, main
from wellspark.llm import queries

if __name__ == "__main__":
    main(offered=discover_jobs(queries))
