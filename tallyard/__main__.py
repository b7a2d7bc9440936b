"""Entry point for `python -m tallyard` and spark-submit."""

import sys

from tallyard.cli import main

if __name__ == "__main__":
    sys.exit(main())
