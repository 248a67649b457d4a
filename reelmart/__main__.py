"""CLI entry point. Run ``python -m reelmart``, or submit this file with ``spark-submit``."""

import sys

from reelmart.cli import main

if __name__ == "__main__":
    sys.exit(main())
