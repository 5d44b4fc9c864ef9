"""Operators and jobs for preparing language-model training data."""
