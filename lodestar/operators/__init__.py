"""Relational and learning operators, each a function over DataFrames."""
