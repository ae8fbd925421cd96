"""Structured Streaming jobs: the live producer, file replay and the classifier."""
