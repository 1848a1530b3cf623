"""Domain-agnostic table operators."""
