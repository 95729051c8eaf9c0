"""Entry point for ``python -m tillwork`` and ``spark-submit``."""

from tillwork.cli import main

if __name__ == "__main__":
    main()
