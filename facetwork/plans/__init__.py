"""Warehouse plans: staging views, the star schema, the mart and its measures."""
