"""Entry point for ``python -m shoplake``."""

from shoplake.cli import main

raise SystemExit(main())
