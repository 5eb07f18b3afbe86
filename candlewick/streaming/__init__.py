"""Structured Streaming jobs over the feed, the candle log and responses."""
