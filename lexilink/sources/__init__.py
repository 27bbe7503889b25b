"""Readers and writers of corpora, wiki dumps and stored text layouts."""
