"""CLI entry point for `python -m rosterlink` and `spark-submit rosterlink/__main__.py`."""

import sys

from rosterlink.cli import main

sys.exit(main())
