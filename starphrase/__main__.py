"""Entry point for ``python -m starphrase`` and ``spark-submit``."""

import sys

from starphrase.cli import main

if __name__ == "__main__":
    sys.exit(main())
