"""Entry point for ``python -m tillhouse``; can also be passed to ``spark-submit``."""

import sys

from tillhouse.cli import main

sys.exit(main())
