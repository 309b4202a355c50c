"""Weather chart tables built from the ``forecast_grid`` archive."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, lit, try_divide

from tallymill.functions.numeric import bin_index
from tallymill.functions.temporal import format_iso_minute
from tallymill.functions.weather import (
    NODES_PER_DEGREE,
    celsius,
    hectopascals,
    signed_longitude,
    valid_time,
    wind_speed,
)
from tallymill.operators.forecast import fields
from tallymill.operators.forecast.contours import (
    EvenlySpacedLevels,
    compute_contour_segments,
    link_segments,
)
from tallymill.operators.forecast.fields import (
    FIELD_KEY,
    NODE_KEY,
    STEP_KEY,
    BoundingBox,
    Field,
    select_field_values,
    pivot_fields,
    with_group_aggregates,
)
from tallymill.operators.forecast.nodes import (
    lookup_nearest_nodes,
    generate_regular_grid,
)
from tallymill.operators.joins import union_all
from tallymill.sources.tables import read_table

# Bin edges for the charts' colour bands.
TEMPERATURE_EDGES_C = range(10, 41, 2)
PRESSURE_EDGES_HPA = range(990, 1027, 4)
HEIGHT_EDGES_M = range(5400, 5881, 40)
WIND_EDGES_M_S = range(3, 28, 3)

# Bounding box for comparing model grids, and the grid spacings in degrees.
COMPARISON_BOX = BoundingBox(south=35, north=44.5, west=-10, east=5)
GRID_SPACINGS = {"quarter": 0.25, "tenth": 0.1}


def _read_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forecast_grid")


def forecast_t500_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean 500 hPa temperature in Celsius per run and node, with each run's min and max mean."""
    series_key = ["run_time", *NODE_KEY]
    per_node = select_field_values(
        _read_grid(spark, data_dir), fields.TEMPERATURE_500, series_key
    ).groupBy(*series_key)
    node_means = per_node.agg(
        count("*").alias("n_steps"), celsius(avg("value")).alias("mean_c")
    )
    return with_group_aggregates(
        node_means,
        ["run_time"],
        F.min("mean_c").alias("region_min_c"),
        F.max("mean_c").alias("region_max_c"),
    )


def forecast_thickness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 850 to 500 hPa layer thickness per step and node, with each run's mean."""
    heights = pivot_fields(
        _read_grid(spark, data_dir), top=fields.HEIGHT_500, bottom=fields.HEIGHT_850
    ).dropna()
    layers = heights.selectExpr(*STEP_KEY, *NODE_KEY, "top - bottom AS thickness_m")
    return with_group_aggregates(
        layers, ["run_time"], avg("thickness_m").alias("run_mean_m")
    )


def forecast_surface_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the analysis (step 0) 2 m temperature and sea-level pressure per node, in chart units and bands."""
    analyses = _read_grid(spark, data_dir).filter("step_h = 0")
    nodes = pivot_fields(
        analyses, kelvin=fields.TEMPERATURE_2M, pascals=fields.SEA_LEVEL_PRESSURE
    ).select(
        "run_time",
        "lat",
        signed_longitude().alias("lon"),
        format_iso_minute("run_time").alias("valid_label"),
        celsius("kelvin").alias("t2m_c"),
        hectopascals("pascals").alias("mslp_hpa"),
    )
    return nodes.withColumns(
        {
            "temp_band": bin_index("t2m_c", TEMPERATURE_EDGES_C),
            "pressure_band": bin_index("mslp_hpa", PRESSURE_EDGES_HPA),
        }
    )


def forecast_height_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of nodes in each 500 hPa height band, per run and step."""
    heights = select_field_values(_read_grid(spark, data_dir), fields.HEIGHT_500)
    band_counts = heights.groupBy(
        *STEP_KEY, bin_index("value", HEIGHT_EDGES_M).alias("band")
    ).agg(count("*").alias("n_nodes"))
    return band_counts.withColumn(
        "share",
        try_divide("n_nodes", F.sum("n_nodes").over(Window.partitionBy(*STEP_KEY))),
    )


def forecast_wind_map(
    spark: SparkSession, data_dir: str, barb_every: int = 4
) -> DataFrame:
    """Return the step 0 wind speed and band at 850 hPa per node, with a barb every ``barb_every`` nodes per axis."""
    winds = pivot_fields(
        _read_grid(spark, data_dir).filter("step_h = 0"),
        u=fields.U_WIND_850,
        v=fields.V_WIND_850,
    ).dropna()
    has_barb = " AND ".join(
        f"{axis} * {NODES_PER_DEGREE} % {barb_every} = 0" for axis in NODE_KEY
    )
    nodes = winds.select(
        "run_time",
        "lat",
        signed_longitude().alias("lon"),
        "u",
        "v",
        wind_speed("u", "v").alias("speed"),
    )
    return nodes.withColumns(
        {"speed_band": bin_index("speed", WIND_EDGES_M_S), "has_barb": expr(has_barb)}
    )


def forecast_contour_lines(
    spark: SparkSession,
    data_dir: str,
    isobar_hpa: float = PRESSURE_EDGES_HPA.step,
    height_m: float = HEIGHT_EDGES_M.step,
) -> DataFrame:
    """Compute isobars in hPa and 500 hPa height contours in metres, as polylines per run and step.

    ``isobar_hpa`` and ``height_m`` set the contour intervals. Levels are aligned with the charts' bands and cover the
    full range of the data.
    """
    grid = _read_grid(spark, data_dir)
    pressure = grid.filter(fields.SEA_LEVEL_PRESSURE.matches()).withColumn(
        "value", hectopascals("value")
    )
    height = grid.filter(fields.HEIGHT_500.matches())
    isobars = compute_contour_segments(
        pressure,
        [*STEP_KEY, *FIELD_KEY],
        EvenlySpacedLevels(isobar_hpa, PRESSURE_EDGES_HPA.start),
    )
    height_contours = compute_contour_segments(
        height,
        [*STEP_KEY, *FIELD_KEY],
        EvenlySpacedLevels(height_m, HEIGHT_EDGES_M.start),
    )
    return link_segments(isobars.union(height_contours))


def ensemble_spaghetti_lines(
    spark: SparkSession, data_dir: str, isotherm_c: float = 25.0
) -> DataFrame:
    """Compute a 2 m isotherm for each ensemble member. Tightly clustered lines indicate high forecast confidence."""
    members = read_table(spark, data_dir, "ensemble_grid").filter(
        fields.TEMPERATURE_2M.matches()
    )
    members_celsius = members.withColumn("value", celsius("value"))
    return link_segments(
        compute_contour_segments(
            members_celsius, [*STEP_KEY, "member_no"], [isotherm_c]
        )
    )


def forecast_region_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, max, mean and area-weighted mean per field and step over the whole grid."""
    return fields.region_stats(_read_grid(spark, data_dir))


def forecast_nearest_level(
    spark: SparkSession,
    data_dir: str,
    short_name: str = "t",
    level_type: str = fields.ISOBARIC,
    level: int = 850,
) -> DataFrame:
    """Select a variable at the available level closest to ``level`` for each step."""
    return fields.select_nearest_level(
        _read_grid(spark, data_dir), Field(short_name, level_type, level)
    )


def forecast_latitude_band_mean(
    spark: SparkSession, data_dir: str, band_degrees: int = 10
) -> DataFrame:
    """Average 500 hPa height by latitude band, longitude and time, for a Hovmöller diagram of travelling waves."""
    heights = select_field_values(_read_grid(spark, data_dir), fields.HEIGHT_500)
    band_south = expr(
        f"int({band_degrees} * floor(lat / {band_degrees})) AS band_south"
    )
    per_band = heights.groupBy(
        *STEP_KEY, band_south, signed_longitude().alias("lon"), valid_time()
    )
    return per_band.agg(count("*").alias("n_nodes"), avg("value").alias("mean_height"))


def forecast_meteogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return time series of temperature, pressure, rain and 850 hPa wind at the node nearest to each of ``places``."""
    series = lookup_nearest_nodes(
        _read_grid(spark, data_dir),
        read_table(spark, data_dir, "places"),
        kelvin=fields.TEMPERATURE_2M,
        pascals=fields.SEA_LEVEL_PRESSURE,
        rain_mm=fields.TOTAL_PRECIPITATION,
        u=fields.U_WIND_850,
        v=fields.V_WIND_850,
    )
    return series.select(
        "place_id",
        *STEP_KEY,
        valid_time(),
        celsius("kelvin").alias("t2m_c"),
        hectopascals("pascals").alias("mslp_hpa"),
        "rain_mm",
        wind_speed("u", "v").alias("wind_speed"),
    )


def grid_nodes(
    spark: SparkSession,
    data_dir: str,
    box: Sequence[float] = COMPARISON_BOX,
    spacings: Mapping[str, float] = GRID_SPACINGS,
) -> DataFrame:
    """Generate model grid nodes within a bounding box (south, north, west, east) and flag those in the archive."""
    box = BoundingBox(*box)
    nodes = union_all(
        generate_regular_grid(spark, box, spacing).withColumn("grid_name", lit(name))
        for name, spacing in spacings.items()
    )
    archive_nodes = (
        _read_grid(spark, data_dir)
        .filter(box.contains())
        .select("lat", signed_longitude().alias("lon"))
        .distinct()
    )
    flagged_nodes = nodes.join(
        archive_nodes.withColumn("covered", lit(True)), NODE_KEY, "left"
    )
    return flagged_nodes.selectExpr(
        "grid_name",
        "lat_idx",
        "lon_idx",
        *NODE_KEY,
        "covered IS NOT NULL AS in_archive",
    )
