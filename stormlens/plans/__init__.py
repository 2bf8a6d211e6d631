"""The analyses: each maps input DataFrames to one lazy result DataFrame."""
