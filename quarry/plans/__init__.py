"""Reusable plan shapes: bounded broadcasts and ranked top-k per group."""
