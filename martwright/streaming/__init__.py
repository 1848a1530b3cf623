"""Structured Streaming versions of the jobs that process rows incrementally."""
