"""Readers of landed pages, legacy snapshots and the stored history, and the writers."""
