"""CLI entry point for ``python -m nextread`` and ``spark-submit``."""

from nextread.cli import main

if __name__ == "__main__":
    main()
