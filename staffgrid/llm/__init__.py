"""Preparation of text corpora for language-model training.

Every module works on a ``documents`` table (doc_id, text, lang, source, n_chars;
other columns are carried or ignored) or on ``conversations``, and offers its
operator as plain functions from DataFrames to DataFrames plus a ``run_*``
function that reads the tables of a folder.
"""
