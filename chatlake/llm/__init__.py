"""Preparing text, vectors and pages for language-model training."""
