"""Batch processing of hospital gateway requests."""
