"""Column expressions for wall-clock timestamps, strict parsing, monetary amounts, keys and codes."""
