"""Table reads, schemas and the keyed Parquet table."""
