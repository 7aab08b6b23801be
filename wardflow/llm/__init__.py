"""Operators that prepare text for language-model training: filters, near-duplicates, tokens, packing.

Every operator takes and returns DataFrames.  :mod:`wardflow.llm.jobs` applies them to the
tables of a data folder with production parameters.
"""
