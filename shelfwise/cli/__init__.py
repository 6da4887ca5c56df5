"""Command-line interface. Run with ``python -m shelfwise <job> ...`` or through ``spark-submit``."""
