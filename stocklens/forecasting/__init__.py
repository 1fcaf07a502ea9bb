"""Demand and stockout models, with their features and backtests."""
