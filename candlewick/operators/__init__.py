"""DataFrame-to-DataFrame operators: candles, ticks, ratios, headlines."""
