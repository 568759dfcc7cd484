"""CLI entry point for the corpus reports: `python -m cratemart.llm REPORT DATA_DIR`."""

from cratemart.cli import main
from cratemart.llm.queries import REPORTS

if __name__ == "__main__":
    main(jobs=REPORTS)
