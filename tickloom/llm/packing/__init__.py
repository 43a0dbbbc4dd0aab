"""Tokenize documents and pack them into as few training sequences as possible."""
