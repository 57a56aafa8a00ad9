"""Lake readers and writers for CSV, JSON and Parquet on any file system that Spark supports."""
