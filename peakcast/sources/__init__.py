"""Readers and writers for the archive, the feed, the feature stores and the model registry."""
