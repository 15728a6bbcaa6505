"""Structured Streaming word counts with state checkpointed to a shared folder."""
