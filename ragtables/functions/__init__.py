"""Column expressions: text cleaning, article fields, QA records, metadata and hashing."""
