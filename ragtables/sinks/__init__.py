"""Writers: partitioned and size-capped JSON Lines, and keyed JSON objects."""
