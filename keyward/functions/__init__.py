"""Column expressions for object keys, timestamps and accounts."""
