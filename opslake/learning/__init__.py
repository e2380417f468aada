"""Models trained on historical incidents and applied with Spark and MLlib."""
