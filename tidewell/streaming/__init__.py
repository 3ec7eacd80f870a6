"""Structured Streaming jobs over message logs and watched folders."""
