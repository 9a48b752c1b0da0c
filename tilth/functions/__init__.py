"""Scalar functions for timestamps, numbers, text and their binary encodings."""
