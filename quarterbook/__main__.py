"""Entry point for ``python -m quarterbook`` and ``spark-submit``."""

import sys

from quarterbook.cli import main

sys.exit(main())
