"""DataFrame operators that Spark lacks: expectations, merges, skew-resistant ordering, connected components, inference."""
