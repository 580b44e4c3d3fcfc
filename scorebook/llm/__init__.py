"""Training-data preparation: near-duplicates, language, toxicity, tokens, mixing and packing."""
