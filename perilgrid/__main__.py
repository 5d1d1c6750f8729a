"""CLI entry point for ``python -m perilgrid`` and ``spark-submit``."""

import sys

from perilgrid.cli import main

if __name__ == "__main__":
    sys.exit(main())
