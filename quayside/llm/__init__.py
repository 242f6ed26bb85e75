"""Corpus preparation for language models: archives, deduplication, filters, packing."""
