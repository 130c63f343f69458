"""Preparing text for language-model training: cleaning, de-duplication, mixing, encoding.

Each module holds one operator with its own interface; ``jobs`` applies them to the
tables of a folder and returns one row per document or page.
"""
