"""CLI entry point for `python -m plumehouse` and `spark-submit`."""

import sys

from plumehouse.cli import main

if __name__ == "__main__":
    sys.exit(main())
