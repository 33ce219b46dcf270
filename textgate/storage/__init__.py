"""Storage for job results. All data is Parquet, written once and never deleted."""
