"""The star schema: dimensions, facts and incremental updates."""
