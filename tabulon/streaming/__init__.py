"""Structured Streaming jobs that process new files incrementally and recover after restarts."""
