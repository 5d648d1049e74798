"""Reusable DataFrame operators: record decoding, skew-safe joins and ordered scans,
replay removal, connected components and frequency sketches."""
