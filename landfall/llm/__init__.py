"""Operators that prepare text, vectors and token files for language-model training."""
