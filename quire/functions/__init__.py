"""Column expressions: text cleaning, tokens, vector maths, Z-order keys."""
