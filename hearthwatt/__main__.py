"""Entry point for ``python -m hearthwatt`` and ``spark-submit``."""

import sys

from hearthwatt.cli import main

sys.exit(main())
