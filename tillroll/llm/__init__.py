"""Preparing text corpora for language-model training: finding copies, unsafe text and secrets, mixing, packing."""
