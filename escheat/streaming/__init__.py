"""Structured Streaming jobs for the death notice and premises transfer feeds."""
