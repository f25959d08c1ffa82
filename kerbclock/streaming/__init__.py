"""Structured Streaming jobs that read from an inbox folder and resume from their checkpoints."""
