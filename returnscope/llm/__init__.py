"""Preparing text, embeddings and web pages for language-model training."""
