"""Preparing text corpora for language-model training: filtering, near
duplicates, decontamination, tokenizing, packing and sharding."""
