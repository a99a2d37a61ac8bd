"""Features, encodings, regressors and error metrics for price models."""
