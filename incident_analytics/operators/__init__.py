"""DataFrame-to-DataFrame operators: validation, deduplication, sampling,
joins, ordering, constraint checks, sketches, features and metrics."""
