"""Reports on hospital utilization and continuity of care."""
