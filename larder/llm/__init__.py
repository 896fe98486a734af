"""Operators that prepare text for training language models.

Each module holds one operator over a table of documents (an integer ``doc_id`` and a
``text``) or of chat turns; ``larder.llm.queries`` applies them to the tables of a folder.
Only the key and text columns are read, so further columns may have any names.
"""
