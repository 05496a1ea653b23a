"""CLI entry point for ``python -m starledger`` and ``spark-submit``."""

from starledger.cli import main

main()
