"""Operators that turn raw documents, chats and embeddings into training data for language models.

Nothing else in the library imports this subpackage, so it can be left out of an installation.
"""
