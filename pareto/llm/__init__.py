"""Operators that clean, de-duplicate, score and mix text corpora."""
