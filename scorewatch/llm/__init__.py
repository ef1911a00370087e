"""Preparation of language-model training data: chat text, mixing, near copies, packing, tokens, URLs, languages, vectors."""
