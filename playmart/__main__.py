"""CLI entry point for ``python -m playmart``."""

from playmart.cli import main

main()
