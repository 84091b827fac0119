"""Jobs of ``(spark, tables_dir)``: each reads a folder of tables and returns a DataFrame."""
