"""Entry point for ``python -m trailhouse`` and ``spark-submit``."""

from trailhouse.cli import main

if __name__ == "__main__":
    main()
