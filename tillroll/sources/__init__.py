"""Data sources and sinks: input tables, Bronze files, the database and datasets."""
