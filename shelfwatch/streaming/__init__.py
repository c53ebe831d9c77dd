"""Structured Streaming jobs. Each job stores its checkpoint alongside its output and resumes from it."""
