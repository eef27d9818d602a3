"""Readers and writers: stored tables, text files, archives, saved count tables."""
