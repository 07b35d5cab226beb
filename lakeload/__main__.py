"""CLI entry point for ``python -m lakeload`` and ``spark-submit``."""

import sys

from lakeload.cli import main

if __name__ == "__main__":
    sys.exit(main())
