"""Column expressions that parse untrusted strings without failing on malformed input."""
