"""Column expressions: fields of a raw line and the keys built from them."""
