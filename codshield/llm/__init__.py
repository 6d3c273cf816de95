"""Preparation of text corpora for language-model training: tokens, duplicates, secrets, quality, language and mixing."""
