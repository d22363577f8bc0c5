"""CLI entry point for ``python -m airgrade.llm`` and ``spark-submit``."""

from airgrade.llm.cli import main

if __name__ == "__main__":
    main()
