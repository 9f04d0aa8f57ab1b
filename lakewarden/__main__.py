"""Entry point for ``python -m lakewarden`` and ``spark-submit``."""

import sys

from lakewarden.cli import main

sys.exit(main())
