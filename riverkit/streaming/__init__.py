"""Structured Streaming: stateful processors and the streaming jobs built on them."""
