"""Entry point for ``python -m hourcast.llm`` and for ``spark-submit``."""

from hourcast.llm.cli import main

if __name__ == "__main__":
    main()
