"""Preparing text for language-model training: cleaning, de-duplication, mixing, sharding and packing."""
