"""DataFrame-to-DataFrame operators: collections, add-log analytics, embedding and search."""
