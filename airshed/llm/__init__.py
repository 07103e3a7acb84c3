"""Text corpus preparation for model training: extraction, filtering, deduplication, mixing and token files."""
