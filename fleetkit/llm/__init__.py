"""Preparation of text corpora for language-model training: token counts, decontamination, near-duplicate
detection, sharding, toxicity, mixing, personal data and binary output."""
