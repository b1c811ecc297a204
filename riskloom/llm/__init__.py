"""Text corpus preprocessing for language-model training: extraction, filtering, deduplication and tokenization.

Nothing else in the library depends on this package. ``queries`` applies each operator to the standard tables.
"""
