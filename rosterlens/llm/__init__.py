"""Operators that turn a raw text corpus into training data for language models.

Unless documented otherwise, operators read the ``doc_id`` (integer) and ``text`` columns and
handle edge cases consistently:

* Null text is treated as an empty string, and long texts are never truncated.
* A null ``doc_id`` is passed through like any other ID.
* Duplicate rows produce duplicate results, and empty input produces empty output.
* Other columns are ignored regardless of their names. Filters pass them through unchanged.

See ``queries`` for predefined jobs over stored tables.
"""
