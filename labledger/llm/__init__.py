"""Text corpus preparation for language model training: filtering, deduplication and packing.

The operators take a DataFrame of documents with the columns ``doc_id`` and ``text``. Unless
documented otherwise, null text is treated as empty, text is never truncated, IDs may be null or
duplicated, and empty input produces empty output. Operators that return their input rows pass
all other columns through and overwrite existing columns that share a name with an output column.
"""
