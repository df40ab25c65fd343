"""Operators for preparing language-model training data.

Each module holds one operator on DataFrames; `queries` applies them to the tables of a
folder (`documents`, `pages`, `embeddings`, `benchmark`, `labels`).
"""
