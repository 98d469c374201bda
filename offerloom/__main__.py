"""CLI entry point for ``python -m offerloom`` and ``spark-submit``."""

from offerloom.cli import main

if __name__ == "__main__":
    main()
