"""Structured Streaming jobs: continuous imports from a drop folder and request streams."""
