"""Training data preparation for language models: filtering, deduplication, mixing, formatting and packing.

A *document* is a row with an integer ``doc_id`` and a ``text`` column. Operators that return documents preserve all
other input columns, overwriting any that share a name with an added column. Nothing else in the library depends on
this package.
"""
