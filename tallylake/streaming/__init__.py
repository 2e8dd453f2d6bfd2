"""Structured Streaming jobs; each one can be stopped at any point and resumed."""
