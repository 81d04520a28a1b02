"""CLI entry point for ``python -m trendmart`` and ``spark-submit``."""

import sys

from trendmart.cli import main

if __name__ == "__main__":
    sys.exit(main())
