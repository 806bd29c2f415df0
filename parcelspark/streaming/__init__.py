"""Structured Streaming jobs over the listing change stream and the estimate writes."""
