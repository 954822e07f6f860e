"""Entry point for ``python -m tabrisk.llm`` and ``spark-submit``."""

from tabrisk.llm.cli import main

if __name__ == "__main__":
    main()
