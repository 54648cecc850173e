"""Operators that prepare a text corpus for training a language model.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. Unless documented
otherwise, null text is treated as empty, empty input produces empty output, and an added column
overwrites any input column of the same name. Texts are always processed in full.
"""
