"""Models fitted on the archive. Each report is a function of ``(spark, data_dir)``."""
