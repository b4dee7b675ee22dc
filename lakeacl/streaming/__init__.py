"""Structured Streaming versions of the stateful jobs: worker events, dead letters and sync."""
