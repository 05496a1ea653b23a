"""Structured Streaming jobs. Each resumes from a checkpoint identified by its job id."""
