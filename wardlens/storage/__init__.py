"""Durable tables on shared storage that survive executor loss and job interruption."""
