"""Streaming versions of the feed jobs: the same end states, maintained as records arrive."""
