"""Read and write party tables and reports on any file system accessible to Spark."""
