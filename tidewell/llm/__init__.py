"""Corpus operators for language-model training data, and the queries over them."""
