"""Entry point for ``python -m numeraire`` and for ``spark-submit``."""

import sys

from numeraire.cli import main

if __name__ == "__main__":
    sys.exit(main())
