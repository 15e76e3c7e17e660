"""CLI entry point for ``python -m tarjetero`` and ``spark-submit``."""

from tarjetero.cli import main

if __name__ == "__main__":
    main()
