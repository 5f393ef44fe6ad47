"""Readers for the stored and incoming tables."""
