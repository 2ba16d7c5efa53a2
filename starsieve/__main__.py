"""Entry point for ``python -m starsieve`` and ``spark-submit``."""

import sys

from starsieve.cli import main

sys.exit(main())
