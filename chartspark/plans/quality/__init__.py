"""Data quality checks on the source records used to build documents."""
