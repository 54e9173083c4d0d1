"""Operators for preparing language-model training data: deduplication, scoring, masking of
personal data, mixing, sharding, tokenization and chat formatting."""
