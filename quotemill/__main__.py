"""Entry point for `python -m quotemill` and for spark-submit."""

from quotemill.cli import main

main()
