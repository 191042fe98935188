"""CLI entry point for ``python -m tocsin`` and ``spark-submit tocsin/__main__.py``."""

import sys

from tocsin.cli import main

sys.exit(main())
