"""Library test suite. Sample tables are read from the TEST_DATA_DIR directory."""
