"""Structured Streaming runners, sinks and table merges for the jobs."""
