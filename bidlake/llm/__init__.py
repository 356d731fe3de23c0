"""Corpus preparation for language-model training, as Spark jobs over document tables.

Each module holds one operator with its own interface (texts, spans, ids,
verdicts) and one query that applies it to a whole table of a folder and
reduces the result to checkable columns.  ``texts`` holds what they share.
"""
