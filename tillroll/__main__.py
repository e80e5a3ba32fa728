"""CLI entry point for `python -m tillroll` and `spark-submit tillroll/__main__.py`."""

import sys

from tillroll.cli import main

sys.exit(main())
