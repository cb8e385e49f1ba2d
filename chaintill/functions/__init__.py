"""Column expressions for hex strings, 256-bit words, wei amounts, UTC timestamps and Keccak."""
