"""Operators that prepare text corpora, vectors and chat logs for model training."""
