"""Entry point for ``python -m textgate`` and ``spark-submit``."""

import sys

from textgate.cli import main

if __name__ == "__main__":
    sys.exit(main())
