"""Query jobs: each function takes ``(spark, base_dir)`` and returns a DataFrame."""
