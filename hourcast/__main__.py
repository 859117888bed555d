"""Entry point for ``python -m hourcast`` and for ``spark-submit``."""

from hourcast.cli import main

if __name__ == "__main__":
    main()
