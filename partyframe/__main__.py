"""Entry point for `python -m partyframe` and `spark-submit`."""

import sys

from partyframe.cli import main

if __name__ == "__main__":
    sys.exit(main())
