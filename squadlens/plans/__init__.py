"""The roster jobs: each a function of DataFrames returning a DataFrame."""
