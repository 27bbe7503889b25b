"""Preparation of language-model training data as Spark jobs over documents, vectors and chats."""
