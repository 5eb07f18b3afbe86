"""Sinks: revision logs, keyed publishing, candle push transports."""
