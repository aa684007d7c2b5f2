"""Operators for preparing text corpora: cleaning, de-duplicating, mixing and encoding documents."""
