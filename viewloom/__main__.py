"""Entry point for ``python -m viewloom`` and ``spark-submit``."""

import sys

from viewloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
