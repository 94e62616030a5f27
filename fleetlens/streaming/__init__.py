"""Structured Streaming versions of the consumption and speeding feeds."""
