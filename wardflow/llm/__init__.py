"""Operators that prepare web and document corpora for language-model training."""
