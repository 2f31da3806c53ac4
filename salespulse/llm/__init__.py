"""Operators that prepare text corpora for language-model training.

Nothing else in the library depends on this subpackage. Every operator takes a
DataFrame of documents (``doc_id``, ``text`` and whatever else it carries) and
returns one; the functions named ``*_query`` apply it to the tables of a folder.
"""
