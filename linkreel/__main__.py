"""CLI entry point for ``python -m linkreel`` and ``spark-submit``."""

import sys

from linkreel.cli import main

if __name__ == "__main__":
    sys.exit(main())
