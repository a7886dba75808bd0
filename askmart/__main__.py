"""Entry point for ``python -m askmart``."""

import sys

from askmart.cli import main

sys.exit(main())
