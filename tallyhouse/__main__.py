"""CLI entry point. Run with `python -m tallyhouse` or pass this file to spark-submit."""

from tallyhouse.cli import main

raise SystemExit(main())
