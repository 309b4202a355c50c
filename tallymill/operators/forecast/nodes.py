"""Generate regular grids and look up the nearest grid node for a place."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from tallymill.functions.numeric import is_finite
from tallymill.functions.weather import nearest_latitude, nearest_longitude
from tallymill.operators.forecast.fields import (
    NODE_KEY,
    BoundingBox,
    Field,
    pivot_fields,
)

NODES_PER_TASK = 4_000_000
PLACES_PER_SALT = 100
MAX_SALTS = 1024


def generate_regular_grid(
    spark: SparkSession, bbox: BoundingBox, spacing: float, decimals: int = 2
) -> DataFrame:
    """Generate a regular grid of ``lat_idx``, ``lon_idx``, ``lat`` and ``lon``, indexed from the south-west corner.

    Each coordinate is computed from its index and then rounded, so floating-point error does not accumulate.
    """
    if spacing <= 0 or bbox.north < bbox.south:
        raise ValueError(
            "the spacing must be positive and the box must run from south to north"
        )
    width = (
        bbox.east - bbox.west if bbox.west <= bbox.east else bbox.east - bbox.west + 360
    )
    n_lat, n_lon = (
        math.floor(round(extent / spacing, 9)) + 1
        for extent in (bbox.north - bbox.south, width)
    )
    ids = spark.range(
        0, n_lat * n_lon, numPartitions=n_lat * n_lon // NODES_PER_TASK + 1
    )
    lon = f"({float(bbox.west)}D + lon_idx * {float(spacing)}D)"
    return ids.selectExpr(
        f"int(id div {n_lon}) AS lat_idx", f"int(id % {n_lon}) AS lon_idx"
    ).selectExpr(
        "*",
        f"round({float(bbox.south)}D + lat_idx * {float(spacing)}D, {decimals}) AS lat",
        f"round(if(round({lon}, {decimals}) >= 180, {lon} - 360, {lon}), {decimals}) AS lon",
    )


def lookup_nearest_nodes(
    grid: DataFrame, places: DataFrame, **fields: Field
) -> DataFrame:
    """Return the fields at the nearest node for each ``place_id`` and step. Places outside the grid are dropped.

    The set of required nodes is bounded by the global grid's 1,038,240, so it is broadcast to filter the grid before
    any shuffle. To limit join skew, each node is salted in proportion to its number of places.
    """
    place_nodes = places.filter(
        is_finite("lon") & expr("lat BETWEEN -90.125D AND 90.125D")
    ).select(
        "place_id",
        nearest_latitude("lat").alias("lat"),
        nearest_longitude("lon").alias("lon"),
    )
    n_salts = expr(
        f"int(least(ceil(count(*) / {PLACES_PER_SALT}), {MAX_SALTS})) AS _salts"
    )
    required_nodes = broadcast(place_nodes.groupBy(*NODE_KEY).agg(n_salts))
    series = pivot_fields(
        grid.join(required_nodes, NODE_KEY, "left_semi"), **fields
    ).join(required_nodes, NODE_KEY)
    replicated_series = series.withColumn(
        "_salt", expr("explode(sequence(0, _salts - 1))")
    ).drop("_salts")
    salted_places = place_nodes.join(required_nodes, NODE_KEY).withColumn(
        "_salt", expr("pmod(hash(place_id), _salts)")
    )
    return salted_places.join(replicated_series, [*NODE_KEY, "_salt"]).drop(
        *NODE_KEY, "_salt", "_salts"
    )
