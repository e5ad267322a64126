"""Library test suite. Reads the sample tables under ``$TEST_DATA_DIR``."""
