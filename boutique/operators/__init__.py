"""Operators: the models and analyses, each a function from DataFrames to a DataFrame."""
