"""Runnable jobs that connect operators to the sources and the warehouse."""
