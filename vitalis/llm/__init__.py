"""Training-data operators: cleaning, de-duplicating, mixing, tokenizing and searching text corpora."""
