"""CLI entry point: ``python -m candlemill --help``."""

from candlemill.cli import main

main()
