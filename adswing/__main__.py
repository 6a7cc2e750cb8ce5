"""Entry point for ``python -m adswing`` and for ``spark-submit``."""

from adswing.cli import main

raise SystemExit(main())
