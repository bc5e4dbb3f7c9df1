"""Storage layer: file system paths, Parquet tables, warehouse layers and run logs."""
