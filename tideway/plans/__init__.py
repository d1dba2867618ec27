"""Ready-made jobs over a folder of Parquet tables, each taking (spark, folder)."""
