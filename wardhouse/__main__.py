"""CLI entry point for ``python -m wardhouse`` and ``spark-submit``."""

import sys

from wardhouse.cli import main

sys.exit(main())
