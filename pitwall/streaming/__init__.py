"""Continuous landing of feed responses with Structured Streaming."""
