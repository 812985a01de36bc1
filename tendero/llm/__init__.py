"""Operators for preparing text corpora: tokens, filters, near copies, mixing and packing."""
