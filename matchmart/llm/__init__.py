"""Corpus preparation for language-model training: counting, filtering, deduplicating, mixing,
archiving, scoring and encoding whole document tables."""
