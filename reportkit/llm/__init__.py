"""Preparation of training text: cleaning, deduplication, scoring, packing and token files."""
