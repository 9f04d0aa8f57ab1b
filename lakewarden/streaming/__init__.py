"""Checkpointed Structured Streaming jobs: landing, promotion and stream monitors."""
