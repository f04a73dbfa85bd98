"""Command-line entry point: ``python -m tallyhouse``."""

import sys

from tallyhouse.cli import main

sys.exit(main())
