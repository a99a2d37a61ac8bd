"""Build, merge and audit the sales star schema: one fact table and four dimensions."""
