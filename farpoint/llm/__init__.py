"""Preparing text corpora for language-model training.

Each module holds one operation on DataFrames: filtering, de-duplication,
decontamination, pseudonyms, archives, exact search and mixing.  ``jobs`` applies
them to the tables of a data folder.
"""
