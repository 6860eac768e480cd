"""Library tests. Generated input tables are read from the ``TEST_DATA_DIR`` directory."""
