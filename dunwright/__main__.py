"""Entry point for running the CLI with `python -m dunwright` or `spark-submit`."""

import sys

from dunwright.cli import main

if __name__ == "__main__":
    sys.exit(main())
