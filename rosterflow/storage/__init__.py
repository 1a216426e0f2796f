"""Storage for intermediate data and job outputs on any file system that Spark can write to."""
