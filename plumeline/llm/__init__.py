"""Text corpus preparation for language model training: filtering, deduplication and packing.

Operators take a DataFrame of documents with an integer `doc_id` and a `text` column. They all
handle edge cases the same way:

- Null text is treated as an empty string, and invalid UTF-8 bytes are replaced with U+FFFD.
- Each text is processed in full. A task holds a few megabytes of text, or one larger document.
- Rows with a null `doc_id` cannot be referenced and are dropped.
- Rows are deduplicated by `doc_id`, keeping the one with the lexicographically greatest text.
- Extra columns may have any name and contain nulls; they never collide with internal columns.
- Empty input produces an empty result with the usual schema.
"""
