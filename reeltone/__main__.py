"""Command-line entry point."""

from reeltone.cli import main

raise SystemExit(main())
