"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless
documented otherwise, they handle edge cases the same way:

- Null text is treated as empty, and long text is never truncated.
- Each row is evaluated on its own text, even if its ``doc_id`` is null or duplicated. Duplicate
  rows each get the same result, one per input row.
- Empty input produces an empty result with the usual schema.
- Other columns are ignored or passed through. Output columns overwrite those with the same name.

No other part of the library imports this package.
"""
