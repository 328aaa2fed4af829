"""Operators that prepare text for language-model training: counting, matching, filtering, mixing, packing."""
