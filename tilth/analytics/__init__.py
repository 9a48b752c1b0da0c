"""Batch analytics for farm data. Each analysis takes DataFrames and returns a DataFrame."""
