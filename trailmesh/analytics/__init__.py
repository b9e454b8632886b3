"""Analytics for trips, places and moving objects, implemented as DataFrame transformations."""
