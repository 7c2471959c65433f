"""Readers for the raw layer. All schemas are explicit; none are inferred."""
