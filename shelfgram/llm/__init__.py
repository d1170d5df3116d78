"""Preparation of language-model training text: cleaning, de-duplication,
classification, search and packing of large document tables."""
