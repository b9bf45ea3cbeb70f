"""Operators for preparing text corpora: packing, token files, fingerprints, language, search, mixing, toxicity, de-duplication."""
