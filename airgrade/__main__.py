"""CLI entry point for ``python -m airgrade`` and ``spark-submit``."""

from airgrade.cli import main

if __name__ == "__main__":
    main()
