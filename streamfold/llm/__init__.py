"""Training-data operators: cleaning, deduplicating, tokenizing and packing text."""
