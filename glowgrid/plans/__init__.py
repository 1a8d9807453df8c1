"""Jobs over a folder of tables: each function takes ``(spark, base_dir)`` and returns a DataFrame."""
