"""Operators that prepare a text corpus for training language models.

Each module holds one operator with its own docstring; `queries` and the top-level
`corpus_pipeline` apply them to whole tables.
"""
