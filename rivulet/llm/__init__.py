"""Corpus operators for preparing language-model training data.

Each module holds one operator: a function from DataFrame to DataFrame that works on
documents (``doc_id``, ``text``), pages or chat messages. ``queries`` applies them to the
tables of a data folder.
"""
