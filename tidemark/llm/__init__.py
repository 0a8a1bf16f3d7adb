"""Preparation of language-model training data on Spark.

Each module holds one operator on a table of documents
(``doc_id, text, lang, source, n_chars``); ``jobs`` applies them to the
``documents`` table of a folder. Operators read whole texts, carry extra
columns where their result is a table of documents, and keep every
intermediate table in the session's shared folder.
"""
