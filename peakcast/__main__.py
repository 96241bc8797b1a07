"""Entry point for ``python -m peakcast`` and ``spark-submit``."""

from peakcast.cli import main

if __name__ == "__main__":
    main()
