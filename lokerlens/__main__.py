"""Entry point for ``python -m lokerlens`` and spark-submit."""

import sys

from lokerlens.cli import main

if __name__ == "__main__":
    sys.exit(main())
