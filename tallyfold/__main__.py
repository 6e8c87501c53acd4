"""CLI entry point for ``python -m tallyfold`` and ``spark-submit``."""

from tallyfold.cli import main

if __name__ == "__main__":
    main()
