"""Operators for preparing language-model training text: cleaning, de-duplication, scoring and mixing."""
