"""Incremental jobs on Structured Streaming over the replica's change feeds."""
