"""Operators that prepare text corpora for training language models.

Each module holds one operator as functions from DataFrames to DataFrames;
``jobs`` applies them to a folder of Parquet tables. Nothing else in the
library imports this subpackage.
"""
