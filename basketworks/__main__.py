"""Entry point for ``python -m basketworks`` and ``spark-submit``."""

import sys

from basketworks.cli import main

if __name__ == "__main__":
    sys.exit(main())
