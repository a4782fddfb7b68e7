"""Operators over text corpora: deduplication, decontamination, scoring, tokens, archives."""
