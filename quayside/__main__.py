"""Entry point for ``python -m quayside`` and for ``spark-submit``."""

from quayside.cli import main

if __name__ == "__main__":
    main()
