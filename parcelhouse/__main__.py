"""Entry point for ``python -m parcelhouse`` and ``spark-submit``."""

import sys

from parcelhouse.cli.main import main

if __name__ == "__main__":
    sys.exit(main())
