"""Writers for Parquet tables, TSV result files and versioned stores."""
