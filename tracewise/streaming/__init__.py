"""Continuous versions of the trace analyses on Structured Streaming."""
