"""Structured Streaming jobs over access logs."""
