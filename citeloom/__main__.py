"""Command-line entry point for ``python -m citeloom`` and ``spark-submit``."""

from citeloom.cli import main

if __name__ == "__main__":
    main()
