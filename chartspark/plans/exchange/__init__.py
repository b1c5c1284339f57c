"""Import and export tables in the formats used by external systems."""
