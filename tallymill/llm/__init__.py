"""Training data preparation for language models: filtering, deduplication, scoring, tokenization and packing.

Most operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Both are nullable, and
duplicate rows are allowed. Operators select only the columns they need, so extra columns never cause name collisions,
and operators that return documents pass extra columns through unchanged. Empty input produces empty output.
"""
