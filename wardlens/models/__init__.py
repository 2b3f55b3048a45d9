"""Training, persistence and inference for boosted-tree and recurrent outcome models."""
