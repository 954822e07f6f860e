"""Entry point for ``python -m tabrisk`` and ``spark-submit``."""

from tabrisk.cli import main

if __name__ == "__main__":
    main()
