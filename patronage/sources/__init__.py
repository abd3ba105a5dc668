"""Readers for the operational tables, and storage for the warehouse they are loaded into."""
