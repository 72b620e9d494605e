"""Reading, validating, merging and storing the trading tables."""
