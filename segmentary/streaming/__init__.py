"""Incremental scoring of newly delivered feature files.

The segmentation jobs are batch jobs. New feature files, however, arrive in a
folder over time; :func:`start_scoring` labels each new file's valid rows
with a stored model as they arrive, through Structured Streaming with a
checkpoint, so every file is scored exactly once even across restarts.
"""

from segmentary.streaming.scoring import start_scoring

__all__ = ["start_scoring"]
