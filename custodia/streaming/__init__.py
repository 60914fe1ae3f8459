"""Structured Streaming jobs over the audit log and the person edit feed."""
