"""Operators for preparing text corpora: cleaning, deduplication, tokens and quality.

Every operator takes a DataFrame of documents, names its id and text columns as
parameters, and returns a new DataFrame keyed by the id. Texts are read whole.
"""
