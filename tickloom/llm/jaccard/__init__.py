"""Exact Jaccard similarity self-join of documents over their word shingles."""
