"""Column functions: JSON field access, numeric checks, hashes and text helpers."""
