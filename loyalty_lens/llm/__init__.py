"""Preparation of text corpora for language-model training: cleaning, scoring, de-duplication, packing."""
