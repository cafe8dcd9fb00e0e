"""Structured Streaming jobs: landed order lines, export files and restatements
applied as they arrive, restartable from their checkpoints."""
