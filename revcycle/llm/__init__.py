"""Operators that prepare text for language-model training, each over DataFrames of any size."""
