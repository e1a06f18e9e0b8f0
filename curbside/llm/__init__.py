"""Corpus preprocessing for language model training: filtering, deduplication, tokenization and packing.

Nothing else in the library imports this package. ``queries`` applies its operators to a data folder.
"""
