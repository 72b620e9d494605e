"""Reusable DataFrame operators over the trading tables."""
