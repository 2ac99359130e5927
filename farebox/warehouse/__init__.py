"""The trip warehouse: staging views, deduplicated trips, the star schema, the revenue mart and their data tests."""
