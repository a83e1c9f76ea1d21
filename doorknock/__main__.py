"""CLI entry point for ``python -m doorknock`` and ``spark-submit``."""

from doorknock.cli import main

if __name__ == "__main__":
    main()
