"""Operators that turn raw text tables into training data.

Each module holds one operator: a function from DataFrames to a DataFrame whose
inputs are named columns, so it works on any table with an id and a text.
"""
