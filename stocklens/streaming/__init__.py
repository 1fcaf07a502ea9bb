"""Structured Streaming jobs that incrementally update tables from reports and uploads."""
