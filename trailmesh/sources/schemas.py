"""Schema definitions. ``lon`` and ``lat`` are planar coordinates in metres; timestamps are wall-clock times."""

# One GPS fix: `tid` is the trajectory ID and `oid` is the moving object's ID.
FIX = "tid BIGINT, oid BIGINT, lon DOUBLE, lat DOUBLE, ts TIMESTAMP_NTZ"
FIX_COLUMNS = ("tid", "oid", "lon", "lat", "ts")

# A fix as sent by a device, with its arrival timestamp.
FEED_MESSAGE = f"msg_id BIGINT, received_ts TIMESTAMP_NTZ, {FIX}"

POI = "id BIGINT, tags STRING, lon DOUBLE, lat DOUBLE"
POI_COLUMNS = ("id", "tags", "lon", "lat")
POI_EDIT = f"edit_no BIGINT, edited_ts TIMESTAMP_NTZ, is_deleted BOOLEAN, {POI}"

TRIP_MODE = "tid BIGINT, travel_mode STRING"

# Rectangles populate the four bounds; circles populate the centre and radius.
SEARCH_AREA = (
    "area_id BIGINT, shape STRING, min_lon DOUBLE, min_lat DOUBLE, max_lon DOUBLE, max_lat DOUBLE, "
    "centre_lon DOUBLE, centre_lat DOUBLE, radius DOUBLE"
)

# One line of a text file; `line_no` is a unique sort key.
LINE = "line_no BIGINT, raw_line STRING"
