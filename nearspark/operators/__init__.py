"""Table-level operators: banding, candidate grouping, similarity joins, components."""
