"""Entry point for `python -m rosterflow` and for spark-submit."""

import sys

from rosterflow.cli import main

if __name__ == "__main__":
    sys.exit(main())
