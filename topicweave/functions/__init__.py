"""Column-level functions: payload codecs, address and time parsing, tokenising."""
