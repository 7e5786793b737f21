"""Operators that prepare text corpora for training language models.

Nothing else in tickloom depends on this subpackage. Operators read only the columns they specify,
so extra input columns never cause name collisions. Unless documented otherwise, null text is treated
as an empty string, documents are processed whole, and an empty input produces an empty result.

Each task holds a few megabytes of text at a time, or a single larger document. Processing uses up to
about 35 bytes of worker memory per input byte, so a 15 MB document needs roughly 500 MB.
"""
