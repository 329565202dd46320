"""Preparing text corpora for training: filtering, deduplication, extraction and mixing."""

from barsmith.session import ship_code

ship_code()
