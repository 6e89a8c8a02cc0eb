"""CLI entry point. Run ``python -m tillbook --help``, or pass this file to ``spark-submit``."""

from tillbook.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
