"""Schema-agnostic DataFrame operators designed to handle skewed keys and large groups."""
