"""Operators for preparing language-model training data: filtering, de-duplication, search, mixing and packing."""
