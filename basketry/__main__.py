"""CLI entry point for ``python -m basketry`` and ``spark-submit``."""

from basketry.cli import main

main()
