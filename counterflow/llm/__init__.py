"""Operators that prepare a text corpus for training a language model.

Documents are rows with a BIGINT `doc_id` and a STRING `text`; either may be null or duplicated. Operators read
only the columns they reference explicitly, so extra columns can have any name. Nothing else in the library depends
on this package.
"""
