"""Learned screening rules and rating models, trained on Spark."""
