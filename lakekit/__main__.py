"""CLI entry point for `python -m lakekit` and `spark-submit`."""

import sys

from lakekit.cli import main

if __name__ == "__main__":
    sys.exit(main())
