"""Incremental processing of new data, in streaming micro-batches or separate batch loads."""
