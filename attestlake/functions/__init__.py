"""Column functions: base58, Borsh readers, claim text, UTC time."""
