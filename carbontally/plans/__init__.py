"""Jobs: each reads the stored tables from a folder, runs the operators and
returns the result as a DataFrame (read back from its sink when it writes).
Every job takes ``(spark, tables_dir)``."""
