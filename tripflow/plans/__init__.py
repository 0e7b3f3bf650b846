"""Reports on the physical plans logged by Spark applications."""
