"""Preparation of text and embedding corpora for training language models.

Every operator takes and returns DataFrames; the modules' job functions apply them to the
stored tables. Nothing outside this package depends on it.
"""
