"""Structured Streaming jobs that update tables incrementally and resume from a checkpoint on restart."""
