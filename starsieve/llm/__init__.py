"""Prepare text for training language models: filter, deduplicate, count, format and pack it."""
