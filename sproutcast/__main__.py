"""Entry point for ``python -m sproutcast`` and ``spark-submit``."""

from sproutcast.cli import main

main()
