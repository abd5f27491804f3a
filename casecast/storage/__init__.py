"""Storage for job output: the shared directory and fault-tolerant Parquet tables."""
