"""CLI entry point for ``python -m transferlens`` and ``spark-submit``."""

import sys

from transferlens.cli import main

if __name__ == "__main__":
    sys.exit(main())
