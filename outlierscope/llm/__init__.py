"""Operators for preparing training text at scale: sharding, deduplication,
filtering, extraction, search, tokenisation, packing and decontamination.

Nothing else in the library imports this subpackage.
"""
