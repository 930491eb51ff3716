"""Feed readers and the Parquet table store the jobs write to."""
