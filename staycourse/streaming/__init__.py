"""Incremental jobs built on Structured Streaming.

Each job processes the files that have arrived since its last run with the same ``output_dir``, stops
once it has caught up, and returns the cumulative result. Checkpoints and state are stored with the
outputs, so a job can be stopped and restarted at any point without losing or duplicating rows.
"""
