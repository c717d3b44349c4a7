"""monokey: order-preserving keys for numeric columns, built and applied with Spark."""
