"""Text corpus preprocessing for LLM training: filtering, deduplication and tokenization."""
