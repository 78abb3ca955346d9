"""Entry point for ``python -m snapsight`` and ``spark-submit``."""

from snapsight.cli import main

if __name__ == "__main__":
    main()
