"""Profiling, distributions and simple regression as distributed jobs that return DataFrames."""
