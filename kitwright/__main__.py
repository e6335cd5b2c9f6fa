"""Entry point for ``python -m kitwright`` and for ``spark-submit``."""

import sys

from kitwright.cli import main

if __name__ == "__main__":
    sys.exit(main())
