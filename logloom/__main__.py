"""CLI entry point: run ``python -m logloom``, or pass this file to ``spark-submit``."""

import sys

from logloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
