"""Entry point for ``python -m tillway`` and for ``spark-submit``."""

from tillway.cli import main

if __name__ == "__main__":
    main()
