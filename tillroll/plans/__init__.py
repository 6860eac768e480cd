"""Spark jobs. Each has an entry point that takes ``(spark, data_dir)`` and returns its result."""
