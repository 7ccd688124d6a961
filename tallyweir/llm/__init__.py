"""Operators that turn a text corpus into training data for language models.

They take a DataFrame of documents with an integer ``doc_id`` and a ``text``. Other columns are
ignored, or passed through unchanged by the operators that filter or rewrite documents. Every input
row is evaluated on its own text and gets its own result, even if its id is null or duplicated.
"""
