"""Structured Streaming versions of the daily reports."""
