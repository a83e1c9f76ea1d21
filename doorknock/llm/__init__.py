"""Text corpus preparation for language model training: filtering, deduplication, mixing and sharding.

The operators take DataFrames of documents with at least ``doc_id`` and ``text``. Unless documented otherwise:

- null text is treated as empty, and texts are never truncated;
- ids may be null or duplicated, and every input row produces its own output row;
- empty input produces empty output;
- an input column with the same name as an output column is overwritten, and no other column names are reserved.

Nothing outside this subpackage imports it.
"""
