"""Structured Streaming jobs, their per-batch sinks and state functions."""
