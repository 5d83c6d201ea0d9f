"""Operators for preparing text corpora and embeddings for training language models."""
