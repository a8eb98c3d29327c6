"""Write and maintain partitioned Parquet tables."""
