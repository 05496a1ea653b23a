"""Batch jobs that combine operators with persisted outputs. Every job is safe to rerun."""
