"""Structured Streaming jobs over copy ledgers, listings and job exports."""
