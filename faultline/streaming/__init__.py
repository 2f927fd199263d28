"""Incremental jobs over the fault feeds read as a stream: daily alert counts and window features."""
