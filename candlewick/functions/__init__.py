"""Column functions: wire decoding and encoding, candle JSON messages."""
