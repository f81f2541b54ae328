"""Structured Streaming forms of the change capture and the live reports."""
