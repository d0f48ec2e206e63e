"""Checkpointed streaming jobs, the query runner and the merge table for update-mode results."""
