"""DataFrame operators: column shaping, skew-aware lookup joins, grouping and similarity joins."""
