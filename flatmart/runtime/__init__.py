"""Cluster runtime utilities: shared scratch space, size checks and concurrent actions."""
