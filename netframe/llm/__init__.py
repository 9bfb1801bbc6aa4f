"""Operators that prepare text, conversations and vectors for training language models."""
