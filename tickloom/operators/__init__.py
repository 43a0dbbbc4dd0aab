"""Generic DataFrame operators based on keys and ordering, with no market data logic."""
