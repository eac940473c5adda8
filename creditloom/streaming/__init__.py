"""Structured Streaming equivalents of the batch jobs, which process records as they arrive."""
