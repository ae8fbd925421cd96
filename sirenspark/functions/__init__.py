"""Column expressions: text cleaning, tokens, hashing and identities."""
