"""``python -m tallyline``: the command-line entry points (see ``tallyline.cli``)."""

import sys

from tallyline.cli import main

sys.exit(main())
