"""Structured Streaming jobs: the city monitor and the live tables derived from its readings."""
