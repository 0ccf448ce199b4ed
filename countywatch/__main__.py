"""Entry point for ``python -m countywatch`` and ``spark-submit``."""

from countywatch.cli import main

if __name__ == "__main__":
    main()
