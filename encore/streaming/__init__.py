"""Structured Streaming forms of the lake writer and the marts."""
