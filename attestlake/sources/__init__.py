"""Readers of landed chain data with fixed schemas."""
