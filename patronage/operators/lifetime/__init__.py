"""Customer lifetime value (CLTV): RFM summaries, the purchase and spend models, and the CLTV data mart."""
