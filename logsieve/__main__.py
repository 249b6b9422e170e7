"""Entry point for ``python -m logsieve`` and application file for ``spark-submit``."""

import sys

from logsieve.cli import main

sys.exit(main())
