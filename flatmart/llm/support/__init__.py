"""Shared corpus utilities: arrays, tokenisation, sharding, bucketing and connected components."""
