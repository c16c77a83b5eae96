"""Structured Streaming jobs that update the lake layers as files arrive."""
