"""Operators for preparing text corpora: cleaning, scoring, de-duplicating, sharding and tokenising."""
