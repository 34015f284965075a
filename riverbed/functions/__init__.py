"""Column expressions: JSON decoding and rendering, producer key hashing, tokens and times."""
