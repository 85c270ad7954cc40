"""Operators that clean, filter, score, mix and pack text for training language models."""
