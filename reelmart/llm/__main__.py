"""Entry point of ``python -m reelmart.llm`` and of ``spark-submit``."""

import sys

from reelmart.llm.cli import main

if __name__ == "__main__":
    sys.exit(main())
