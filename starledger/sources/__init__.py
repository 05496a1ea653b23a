"""Readers and writers for files, stored tables, SQL databases, topics and the review service."""
