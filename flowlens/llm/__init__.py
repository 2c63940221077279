"""Corpus preparation for language-model training: deduplication, cleaning, scoring, tokens and archives."""
