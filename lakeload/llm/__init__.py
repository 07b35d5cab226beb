"""Turn a table of documents into training data for language models.

Every operator takes a DataFrame with an integer ``doc_id`` and a ``text`` column. Null text is treated as empty,
extra columns are ignored or passed through regardless of their names, and empty input produces an empty result.
"""
