"""``python -m ledgerlake``: see ``ledgerlake.cli``."""

import sys

from ledgerlake.cli import main

sys.exit(main())
