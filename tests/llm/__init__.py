"""Tests for the corpus operators, using brute-force references, round trips and held-out data."""
