"""Writers for Parquet directories, catalog tables, versioned tables, CSV files and relational databases."""
