"""Models trained on and applied to data lake tables with Spark."""
