"""Preparation of text corpora for language-model training: filters, fingerprints, mixing and tokens."""
