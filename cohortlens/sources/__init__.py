"""Readers for the stored account tables and raw CSV uploads."""
