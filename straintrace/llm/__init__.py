"""Corpus preprocessing for language-model training: filter, deduplicate, redact, tokenize, shard.

Nothing else in the library depends on this subpackage. Its operators follow these conventions:

- Null text is treated as empty, and invalid UTF-8 bytes are treated as U+FFFD.
- Text is never truncated. Offsets are in code points, zero-based and end-exclusive.
- Operators that add columns overwrite those of the same name and preserve all others. Operators
  that filter or rewrite rows return exactly their input columns.
- Empty input produces an empty result with the usual output schema.
"""
