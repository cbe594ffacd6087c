"""The customer mart: one row per customer and month, kept current by incremental refreshes."""
