"""Operators that turn a raw text corpus into training data for language models.

Operators take a DataFrame of documents with `doc_id` and `text`. Null text is treated as an empty
string. Additional columns may have any name and are either ignored or passed through. A column
added by an operator overwrites an input column of the same name. Nothing else in the library
imports this package.
"""
