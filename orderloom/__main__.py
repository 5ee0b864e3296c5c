"""CLI entry point for ``python -m orderloom``, also usable as the ``spark-submit`` application file."""

import sys

from orderloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
