"""The five model development stages. Each takes DataFrames and writes its results to a ``Store``."""
