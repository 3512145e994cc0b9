"""CLI entry point for the corpus queries: `python -m quaybook.llm COMMAND DATA_DIR`."""

import sys

from quaybook.catalog import get_module_commands
from quaybook.cli import main
from quaybook.llm import queries

if __name__ == "__main__":
    sys.exit(main(offered=get_module_commands(queries)))
