"""Readers with explicit schemas, raw-line parsers and topic readers."""
