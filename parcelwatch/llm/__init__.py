"""Operators that preprocess a text corpus for language model training.

All operators follow these conventions:

- Null text is treated as empty, and invalid UTF-8 bytes are decoded as U+FFFD.
- Empty input produces an empty result with the usual schema.
- Each row is a separate document, even if its id is null or the row is a duplicate.
- Added columns overwrite input columns of the same name; all other columns pass through.
- Texts are processed whole. Task memory scales with the longest text, not the partition size.
- Reused intermediate results are written under ``spark.checkpoint.dir``, so they survive executor loss.
"""
