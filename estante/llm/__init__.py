"""Operators for preparing language-model training data: tokens, duplicates, leaks, secrets, languages."""
