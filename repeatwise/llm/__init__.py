"""Preparation of text corpora for language-model training: finding, filtering, deduplicating and mixing documents."""
