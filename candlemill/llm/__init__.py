"""Text corpus preparation for language model training. See the README in this folder.

Documents are rows with an integer ``doc_id`` and a ``text``. Operators read only the columns they
name. When they return the input columns, a result column overwrites any with the same name.
"""
