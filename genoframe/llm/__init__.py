"""Operators that turn raw documents and pages into training data for language models.

Unless documented otherwise, an operator takes `documents` with doc_id and text columns, and:

- processes every text without truncation, treating null text as empty;
- treats a null doc_id like any other value, and returns an identical result for each duplicate row;
- ignores extra columns regardless of name, or passes them through unchanged if it is a filter;
- returns no rows for empty input.

Each text is a single row, so a task needs enough memory for several copies of it and its result.
Beyond that, multi-megabyte texts are processed in chunks, which does not affect the result. Chunks
usually end at ASCII whitespace; a span without any needs up to about 32 times its size in memory.
Tokenizers that do not operate word by word receive the whole text.
"""
