"""Operators that prepare training text for language models, written for Spark tasks."""
