"""Operators for building training corpora from documents, pages, conversations and embeddings."""
