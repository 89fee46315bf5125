"""Key profiling and read reconciliation, run as Spark jobs."""
