"""Column expressions: typed JSON decoding, time handling, clinical features."""
