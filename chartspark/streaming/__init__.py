"""Structured Streaming jobs.

Each job takes streaming DataFrames and an output folder, checkpoints inside that folder, and
returns the running query. Without ``every`` it processes all available data and then stops, so it
can be scheduled; with a trigger interval such as ``"1 minute"`` it keeps running.
"""
