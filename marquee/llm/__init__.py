"""Preparation of language-model training text: archives, extraction, language
and quality models, deduplication, decontamination, mixing and sharding."""
