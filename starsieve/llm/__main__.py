"""Run a training-data job: ``python -m starsieve.llm corpus <job> --data-dir DIR``."""

import sys

from starsieve.cli import main
from starsieve.llm import jobs

sys.exit(main(offered={"corpus": [jobs]}))
