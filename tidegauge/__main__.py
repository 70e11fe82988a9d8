"""CLI entry point: run ``python -m tidegauge``, or pass this file to ``spark-submit``."""

from tidegauge.cli import main

if __name__ == "__main__":
    main()
