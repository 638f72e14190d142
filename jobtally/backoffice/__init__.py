"""Typed, deduplicated views of the back-office tables, whose source columns are all free text."""
