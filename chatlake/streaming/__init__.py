"""Structured Streaming versions of the analyses.

Sources are landing folders that receive parquet files over time (stored
message rows in load order, or uploaded export files in upload order). Every
job keeps its progress in a checkpoint folder, so it can be stopped and
started again at any point without losing or double-counting rows.
"""
