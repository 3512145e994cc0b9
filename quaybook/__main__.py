"""Entry point for `python -m quaybook` and `spark-submit`."""

import sys

from quaybook.cli import main

if __name__ == "__main__":
    sys.exit(main())
