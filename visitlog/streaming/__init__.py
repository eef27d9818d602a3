"""Incremental jobs over release files as they land."""
