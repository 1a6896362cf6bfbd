"""Operators that prepare text corpora for language-model training: filtering, deduplication,
mixing, tokenising and archiving. Each module holds one operator over any DataFrame; ``jobs``
applies them to a folder of tables."""
