"""Named jobs.  Each job function takes ``(spark, tables_dir)``, reads the
tables it needs from ``<tables_dir>/<name>.parquet`` and returns a DataFrame.
Jobs that write do so below a fresh folder of the shared checkpoint root."""
