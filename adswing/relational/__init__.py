"""Domain-independent DataFrame algorithms: joins, ranking and connected components."""
