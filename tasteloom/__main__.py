"""Entry point for ``python -m tasteloom`` and for ``spark-submit``."""

import sys

from tasteloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
