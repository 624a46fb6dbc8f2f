"""Readers for the raw inputs, and the output folders that jobs publish to."""
