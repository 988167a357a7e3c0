"""Incremental versions of the order-level reductions, on Structured Streaming."""
