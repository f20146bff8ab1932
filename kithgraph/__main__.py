"""Entry point for ``python -m kithgraph`` and ``spark-submit``."""

import sys

from kithgraph.cli import main

if __name__ == "__main__":
    sys.exit(main())
