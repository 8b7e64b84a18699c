"""Structured Streaming jobs over arriving account, score and upload records."""
