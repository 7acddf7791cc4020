"""CLI entry point for ``python -m weftmart`` and ``spark-submit``."""

import sys

from weftmart.cli import main

if __name__ == "__main__":
    sys.exit(main())
