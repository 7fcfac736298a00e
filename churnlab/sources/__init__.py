"""I/O for raw log files, Parquet tables and the cluster's shared scratch directory."""
