"""CLI entry point for ``python -m fleetgauge`` and ``spark-submit``."""

from fleetgauge.cli import main

if __name__ == "__main__":
    main()
