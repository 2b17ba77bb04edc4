"""Corpus preprocessing for language models: extraction, language filtering, deduplication, mixing and tokenisation.

Nothing else in the library imports this package. See `documents` for the conventions shared by all operators.
"""
