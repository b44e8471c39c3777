"""Text corpus preparation for language model training: filter, deduplicate, tokenize and pack.

Operators take a DataFrame of documents with an integer ``doc_id`` column and a ``text`` column.
Unless documented otherwise:

- null text is treated as empty, and text is never truncated;
- ids may be null or duplicated, and every input row produces its own output row;
- other columns are ignored regardless of name; filters pass them through unchanged;
- empty input produces an empty result with the usual schema.
"""
