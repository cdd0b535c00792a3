"""Operators that turn a raw text corpus into training data for language models.

They deduplicate, filter, mix, tokenize and shard documents, and search their embeddings. Nothing
else in Landfall depends on this package. Its `README.md` describes each operator.
"""
