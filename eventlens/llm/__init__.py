"""Preparation of text corpora for language-model training, on Spark.

Each module holds one operator as a plain ``DataFrame -> DataFrame`` function: byte-level
encoding, token counts, a binary token store, sequence packing, main-text extraction,
quality rules, near-duplicate detection on texts and on embeddings, removal of repeated
passages, and detection of personal data. ``jobs`` applies them to the corpus tables.
"""
