"""Structured Streaming loads with checkpointed, restartable progress."""
