"""Load forecast messages into grid tables stored as plain, partitioned Parquet."""

import math
from collections.abc import Sequence

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bit_or,
    broadcast,
    col,
    expr,
    format_string,
    greatest,
    lit,
)
from pyspark.sql.types import StructType

from tallymill.execution import ScratchTable
from tallymill.functions.numeric import finite_or_null
from tallymill.functions.weather import NODES_PER_DEGREE, run_label, signed_longitude
from tallymill.operators.forecast.fields import (
    FIELD_KEY,
    GRID_KEY,
    STEP_KEY,
    BoundingBox,
)
from tallymill.operators.forecast.messages import (
    VALUES_PER_TASK,
    is_complete,
    newest,
    num_tasks_for_values,
    unpack,
)
from tallymill.operators.joins import broadcast_if_small, null_safe_join, lookup_join
from tallymill.sources import files
from tallymill.sources.parquet import read_parquet, write_if_absent, write_parquet
from tallymill.sources.splits import scan_one_split_per_task
from tallymill.sources.tables import SCHEMAS

STEPS_PER_COMMIT = 500

_VALUES_SCHEMA = f"{SCHEMAS['forecast_grid']}, message_id bigint, run string"
_ID_BITMAP_SCHEMA = "first_id bigint, bits bigint"
_FIRST_ID_EXPR = "message_id & ~63L"


def _build_id_bitmaps(messages: DataFrame) -> DataFrame:
    """Encode message ids as 64-bit bitmaps: ``first_id`` starts each range, and ``bits`` marks the ids present."""
    bits = expr("bit_or(shiftleft(1L, int(message_id & 63))) AS bits")
    return messages.groupBy(expr(f"{_FIRST_ID_EXPR} AS first_id")).agg(bits)


def _id_range_predicate(column: str, bitmaps: DataFrame) -> Column:
    """Return a range predicate covering all ids in the bitmaps. Unlike a join, it enables data skipping."""
    min_id, max_id = bitmaps.agg(F.min("first_id"), F.max("first_id") + 63).first()
    return col(column).between(min_id, max_id)


def _repartition_by_run(
    df: DataFrame, n_values: Column, hash_keys: Sequence[str]
) -> DataFrame:
    """Balance rows across tasks, weighted by ``n_values``, since a write partitioned by run sorts each task's rows.

    Runs are assigned consecutive ranges, and a hash of ``hash_keys`` positions each row within its run's range.
    Large runs therefore span many tasks while small runs share one, which keeps the file count low. Only the size
    of each run is collected to the driver.
    """
    run_sizes = df.groupBy("run_time").agg(
        greatest(F.sum(n_values), lit(1)).alias("_size")
    )
    spark = df.sparkSession
    sizes_table = run_sizes.toArrow()
    if (total := sum(sizes_table["_size"].to_pylist())) <= VALUES_PER_TASK:
        return df
    ranges_table = sizes_table.append_column(
        "_end", pc.cumulative_sum(sizes_table["_size"])
    )
    run_ranges = spark.createDataFrame(
        ranges_table, StructType([*run_sizes.schema]).add("_end", "long")
    )
    n_tasks = num_tasks_for_values(spark, total)
    task_id = expr(
        f"int((_end - 1 - pmod(xxhash64({', '.join(hash_keys)}), _size)) div {math.ceil(total / n_tasks)})"
    )
    assigned = null_safe_join(df, broadcast(run_ranges), ["run_time"], "left").select(
        *df.columns, task_id.alias("_task")
    )
    return assigned.repartitionById(n_tasks, "_task").drop("_task")


def _repartition_and_unpack(messages: DataFrame) -> DataFrame:
    """Repartition complete messages while they are still packed, then unpack them into grid rows."""
    return unpack(
        _repartition_by_run(
            messages.filter(is_complete()), array_size("vals"), ["message_id"]
        )
    )


class ForecastArchive:
    """A merge-on-read store of the latest value for each step, field and node.

    ``values`` is append-only and partitioned by run. Each value stores its message id and the latest message takes
    precedence, so messages may be duplicated, late or batched arbitrarily, and an interrupted merge is safe to retry.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._values = f"{path}/values"
        self._applied = f"{path}/applied"

    def seed(self, grid: DataFrame) -> None:
        """Initialize the archive from a grid table, unless it already exists."""
        if files.exists(self._spark, self._values):
            return
        balanced = _repartition_by_run(grid, lit(1), ["step_h", *FIELD_KEY, "lat"])
        df = balanced.select(
            *GRID_KEY,
            finite_or_null("value").alias("value"),
            expr("bigint(NULL) AS message_id"),
        )
        write_if_absent(
            df.withColumn("run", run_label()), self._values, partition_by=["run"]
        )

    def merge(self, messages: DataFrame) -> None:
        """Append complete messages. Only the partitions of their runs change, and no existing data is read."""
        df = _repartition_and_unpack(messages).withColumn("run", run_label())
        df.write.parquet(self._values, mode="append", partitionBy="run")

    def catch_up(self, feed: DataFrame) -> None:
        """Incrementally merge messages not applied by an earlier call, leaving runs without new messages untouched.

        Applied ids are checkpointed as bitmaps, and only those in the feed's id range are read. The checkpoint is
        written after the merge, so a failure in between only causes the next call to merge those messages again.
        """
        incoming = pending = ScratchTable(_build_id_bitmaps(feed))
        if has_checkpoint := files.exists(self._spark, self._applied):
            applied = read_parquet(
                self._spark, self._applied, _ID_BITMAP_SCHEMA
            ).filter(_id_range_predicate("first_id", incoming.rows))
            joined = incoming.rows.join(
                applied.groupBy("first_id").agg(bit_or("bits").alias("old")),
                "first_id",
                "left",
            )
            pending = ScratchTable(
                joined.selectExpr(
                    "first_id", "bits & ~coalesce(old, 0) AS bits"
                ).filter("bits != 0")
            )
            incoming.release()
            in_range = feed.filter(
                _id_range_predicate("message_id", pending.rows)
            ).withColumn("first_id", expr(_FIRST_ID_EXPR))
            feed = lookup_join(in_range, pending.rows, "first_id").filter(
                "getbit(bits, int(message_id & 63)) = 1"
            )
        if not has_checkpoint or not pending.rows.isEmpty():
            self.merge(feed)
            pending.rows.sort("first_id").write.parquet(self._applied, mode="append")
        pending.release()

    def read(self) -> DataFrame:
        """Return the latest grid rows with their ``message_id``. Filters on run, step, field or node are pushed down.

        The call itself reads only the row counts in the file footers. A file holds at most one task's output, so each
        gets its own read task; bin-packing by file size would assign dozens of files to a single task.
        """
        return newest(
            scan_one_split_per_task(
                self._spark,
                lambda session: read_parquet(session, self._values, _VALUES_SCHEMA),
            )
        )


def extract_region(
    messages: DataFrame,
    path: str,
    bbox: BoundingBox,
    predicate: str,
    steps_per_commit: int = STEPS_PER_COMMIT,
) -> DataFrame:
    """Write the nodes within ``bbox`` from matching messages, partitioned by run and step, and read them back.

    ``predicate`` is a SQL condition on the messages. Partitions are committed in batches of ``steps_per_commit`` and
    become visible only when complete. Existing partitions are skipped, so a path written with a different bounding
    box or predicate is rejected.
    """
    spark = messages.sparkSession
    partition_columns = {"run": run_label(), "step": format_string("%03d", "step_h")}
    files.pin_parameters(
        spark,
        f"{path}/_extract.json",
        {"box": list(bbox), "wanted": " ".join(predicate.split())},
        "extract",
    )
    lat_overlaps = f"lat0 >= {float(bbox.south)}D AND lat0 - (n_lat - 1) / {NODES_PER_DEGREE} <= {float(bbox.north)}D"
    candidates = messages.filter(predicate).filter(lat_overlaps)
    partition_dir = format_string("run=%s/step=%s", *partition_columns.values())
    steps = ScratchTable(candidates.select(*STEP_KEY).distinct()).rows

    def extract_nodes(selected_messages: DataFrame) -> DataFrame:
        nodes = newest(
            _repartition_and_unpack(selected_messages).filter(bbox.contains())
        )
        return nodes.withColumn("lon", signed_longitude()).drop("message_id")

    def commit_partitions(run_time_by_dir: dict[str, str]) -> None:
        # The run_time range is implied by the partition filter, but only the range enables data skipping.
        min_run, max_run = (
            lit(bound(run_time_by_dir.values())).cast("timestamp_ntz")
            for bound in (min, max)
        )
        df = extract_nodes(
            candidates.filter(
                col("run_time").between(min_run, max_run)
                & partition_dir.isin(list(run_time_by_dir))
            )
        )
        staging_dir = files.OwnedDirectory(
            spark, staging_path := files.temp_sibling_path(f"{path}/run")
        )
        write_parquet(
            df.withColumns(partition_columns).hint("rebalance", *partition_columns),
            f"{staging_path}/rows",
            partition_by=list(partition_columns),
        )
        for name in files.glob_paths(spark, f"{staging_path}/rows", "run=*/step=*"):
            files.rename(spark, f"{staging_path}/rows/{name}", f"{path}/{name}")
        staging_dir.remove()

    partitions = steps.select(
        partition_dir.alias("folder"), expr("string(run_time)")
    ).orderBy("folder")
    cursor = ""
    while page := dict(
        partitions.filter(col("folder") > cursor).take(steps_per_commit)
    ):
        if missing := {
            name: run
            for name, run in page.items()
            if not files.exists(spark, f"{path}/{name}")
        }:
            commit_partitions(missing)
        cursor = max(page)
    region_df = read_parquet(
        spark,
        path,
        extract_nodes(candidates.limit(0)).withColumns(partition_columns).schema,
    ).drop(*partition_columns)
    return region_df.join(broadcast_if_small(steps), STEP_KEY, "left_semi")
