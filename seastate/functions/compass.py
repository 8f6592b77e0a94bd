"""Degrees to 16-point compass labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The sixteen compass points clockwise from north; each covers a 22.5-degree
# wedge centred on its heading, closed below and open above.
COMPASS_POINTS = ("N", "NNE", "NE", "ENE", "E", "ESE", "SE", "SSE",
                  "S", "SSW", "SW", "WSW", "W", "WNW", "NW", "NNW")
WEDGE_DEGREES = 22.5


def degrees_to_compass(deg: Column | str) -> Column:
    """Compass label of a direction in degrees; NULL for NULL.

    Values below 11.25 or from 348.75 up are N, including negatives and
    values above 360: the wedges do not wrap. Comparisons rather than
    floor arithmetic keep values just below an edge in the right wedge.
    """
    d = F.col(deg) if isinstance(deg, str) else deg
    half = WEDGE_DEGREES / 2
    # Wedges are tested in order, so each arm needs only its upper edge.
    expr = F.when(d.isNull(), F.lit(None).cast("string")).when(d < half, COMPASS_POINTS[0])
    for i, label in enumerate(COMPASS_POINTS[1:], start=1):
        expr = expr.when(d < half + i * WEDGE_DEGREES, F.lit(label))
    return expr.otherwise(F.lit(COMPASS_POINTS[0]))
