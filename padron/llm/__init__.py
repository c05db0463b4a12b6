"""Operators for preparing text corpora: filtering, deduplication, search and tokenisation.

Every module holds one operator (or a helper that several share) with its own
DataFrame interface; ``jobs`` applies them to a folder of tables.
"""
