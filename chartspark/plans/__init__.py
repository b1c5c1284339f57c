"""Batch jobs and reports. Each takes a SparkSession and a source, and returns a DataFrame."""
