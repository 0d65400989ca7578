"""Preparation of text corpora for language-model training: language identification,
de-duplication, decontamination, tokenization, sharding, search and scoring."""
