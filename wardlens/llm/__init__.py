"""Training corpus preparation: filtering, deduplication, tokenization and archiving."""
