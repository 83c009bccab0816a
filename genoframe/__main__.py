"""CLI entry point for `python -m genoframe` and `spark-submit`."""

from genoframe.cli import main

main()
