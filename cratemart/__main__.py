"""CLI entry point for `python -m cratemart`."""

from cratemart.cli import main

if __name__ == "__main__":
    main()
