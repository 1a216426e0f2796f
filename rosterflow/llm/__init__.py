"""Corpus preparation for language model training: filtering, deduplication, scoring, tokenization and sharding.

Operators take a DataFrame with an integer `doc_id` column and a `text` column. Unless documented otherwise:

- null text is treated as empty, and text is never truncated, regardless of length;
- there is one output row per input row, including rows with a null `doc_id` and duplicate rows;
- other columns pass through unchanged, except that an output column overwrites an input column of the same name;
- empty input produces an empty result with the usual schema.

Nothing else in the library imports this subpackage.
"""
