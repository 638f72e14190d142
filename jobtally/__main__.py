"""Entry point for ``python -m jobtally`` and spark-submit."""

import sys

from jobtally.cli import main

sys.exit(main())
