"""Default spatial and temporal parameters for the standard reports. Callers can override all of them."""

from datetime import date

from trailmesh.geometry import Circle, Rectangle

# The study region and its central circle, in planar metres.
REGION = Rectangle(
    min_lon=-339220.0, min_lat=4444725.0, max_lon=-309375.0, max_lat=4478070.0
)
CENTRE = Circle(lon=-322357.0, lat=4463408.0, radius=2000.0)

# Report filters: the restaurant tag, the proximity threshold,
# the first and last month of the hot-spot season, and the years whose POIs are ranked.
RESTAURANT_TAG = "amenity=restaurant"
NEARBY_METRES = 100.0
SEASON = (2, 6)
YEARS = (2008, 2009)

# Models are trained on movement data before this date and applied to data from this date onward.
TRAINING_END = date(2009, 7, 1)
