"""Operators that prepare a text corpus for training language models.

Documents are ``(doc_id, text)`` rows. Operators read only their documented columns, so additional
columns may have any name. Nothing else in the library depends on this subpackage.
"""
