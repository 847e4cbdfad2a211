"""CLI entry point for `python -m logsmelt` and `spark-submit`."""

import sys

from logsmelt.cli import main

if __name__ == "__main__":
    sys.exit(main())
