"""Operators that prepare a corpus for training language models. See README.md in this directory for details.

Documents are rows with a bigint ``doc_id`` and a string ``text``. A *word* is a maximal run of characters other than
ASCII whitespace (space and U+0009 to U+000D). Nothing else in the library depends on this package.
"""
