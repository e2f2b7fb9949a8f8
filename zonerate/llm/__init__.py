"""Preparing a text corpus for language-model training.

Each module holds one operator on a table of documents (or pages): language
identification, line and document de-duplication, quality rules, licence and
secret scans, fingerprints, source mixing and byte-level BPE. ``jobs`` applies
them to the stored tables. Nothing outside this subpackage imports it.
"""
