"""Structured Streaming jobs for the live payment feed and incoming raw files."""
