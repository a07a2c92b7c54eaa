"""Table sources and sinks. Paths can be any URI supported by Spark's file system layer."""
