"""Jobs that clean, filter, deduplicate and tokenize text collections for training."""
