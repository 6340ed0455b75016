"""Skew-resistant join and ordering operations that stay distributed when one key holds a large share of the rows."""
