"""Entry point for ``python -m shoptrail`` and for ``spark-submit``."""

import sys

from shoptrail.cli import main

if __name__ == "__main__":
    sys.exit(main())
