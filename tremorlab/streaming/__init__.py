"""Structured Streaming jobs that keep the analyses current as readings and files arrive."""
