"""Prepare text corpora for language-model training: filter, deduplicate, scrub and tokenize.

Every operator takes a DataFrame of documents with a long ``doc_id`` and a string ``text``. Unless
documented otherwise, it returns one row per input row with its output columns added. Output
columns replace input columns of the same name, all other columns are preserved, and null text is
treated as empty.
"""
