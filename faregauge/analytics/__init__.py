"""Batch reports that take ride DataFrames and models and return result DataFrames."""
