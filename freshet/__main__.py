"""Entry point for ``python -m freshet`` and the application file for ``spark-submit``."""

import sys

from freshet.cli import main

if __name__ == "__main__":
    sys.exit(main())
