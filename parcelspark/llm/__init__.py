"""Preparing text corpora for language-model training: sharding, search, near copies,
filtering, decontamination, sanitising, tokenising and packing."""
