"""Training data preparation for language models: filter, deduplicate, mix, pack and shard.

Nothing else in the library imports this subpackage. Its operators share these conventions:

- A word is a run of characters other than space and U+0009 to U+000D. Null text has no words.
- Text is never truncated, and empty input produces an empty result.
- An operator that adds columns preserves all other columns, regardless of name. An input column
  is overwritten only if it has the same name as a documented output column.
- Intermediate results go to the shared directory, so losing an executor loses only running tasks.
"""
