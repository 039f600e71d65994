"""Entry point for ``python -m inventmap`` and ``spark-submit``."""

import sys

from inventmap.cli import main

if __name__ == "__main__":
    sys.exit(main())
