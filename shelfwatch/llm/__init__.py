"""Preprocessing of crawled text for LLM training. Nothing else in the library depends on this package."""
