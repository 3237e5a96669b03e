"""Multi-step jobs and the catalogue of ``(spark, data_dir)`` entry points."""
