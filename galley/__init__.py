"""Order and review analytics for a restaurant chain, on plain Apache Spark."""
