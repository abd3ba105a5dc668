"""Sales, store, product, customer and segment reports."""
