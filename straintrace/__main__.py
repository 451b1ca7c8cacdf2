"""Entry point for `python -m straintrace` and `spark-submit`."""

import sys

from straintrace.cli import main

sys.exit(main())
