"""The star load: postings files in, staging, six dimensions, two facts and a calendar out.

Every landing file is one batch, loaded in order of its modification time (then path). A batch
whose staging text exceeds a declared length is rejected whole. An accepted batch replaces the
staging table, appends new members to the six dimensions and then appends its distinct facts.

:class:`StarLoad` computes the effect of any number of consecutive batches in one set of
distributed aggregations and joins (see :mod:`starforge.operators.dimensions`), which is what
a file-by-file loop would produce, without running one job per file. Loading one new file is
the same computation with a single batch and the current tables as ``existing``.
"""

from __future__ import annotations

import datetime as _dt
import time
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import cached_property, reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from starforge.model import (
    CALENDAR_DAYS,
    CALENDAR_START,
    DATE_TABLE,
    DIMENSIONS,
    DIMENSIONS_BY_TABLE,
    FACTS,
    FACTS_BY_TABLE,
    STAGING_COLUMNS,
    STAGING_TABLE,
    STAR_TABLES,
)
from starforge.operators.calendar import build_dim_date
from starforge.operators.dimensions import load_dimensions
from starforge.operators.facts import load_fact, staged_columns
from starforge.operators.flatten import flatten_postings, posting_rejects_batch, staged_row_count
from starforge.operators.keys import assign_surrogate_keys, materialize
from starforge.session import scratch_dir

LOAD_STAGES = ("staging", "dimensions", "facts")


def default_load_ts() -> _dt.datetime:
    """The load time stamped on a run's rows: now, in UTC, to the second, without a zone."""
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def number_batches(
    postings: DataFrame,
    keep_empty: bool = False,
    first_load_id: int = 1,
    load_ts: _dt.datetime | None = None,
) -> DataFrame:
    """One row per landing file: its ``load_id``, load time, acceptance and staged row count.

    Files are numbered from ``first_load_id`` by ``file_modified`` then ``source_file``. The
    acceptance check runs on the nested records, with no explode.
    """
    files = postings.groupBy("source_file").agg(
        F.max("file_modified").alias("file_modified"),
        F.max(posting_rejects_batch(keep_empty)).alias("_rejected"),
        F.sum(staged_row_count(keep_empty)).cast("long").alias("staged_rows"),
    )
    numbered = assign_surrogate_keys(files, ["file_modified", "source_file"], "load_id", first_load_id - 1)
    return numbered.select(
        "load_id",
        "source_file",
        "file_modified",
        F.lit(load_ts or default_load_ts()).cast("timestamp_ntz").alias("load_ts"),
        (~F.col("_rejected")).alias("accepted"),
        "staged_rows",
    )


@dataclass
class StarLoad:
    """The star tables' appends for a run of consecutive batches.

    ``existing`` maps table names to their current rows (completed loads only); missing tables
    are empty. All returned DataFrames are the rows this run appends; ``table`` adds the
    existing rows for dimensions and facts.
    """

    postings: DataFrame
    keep_empty: bool = False
    null_safe: bool = False
    first_load_id: int = 1
    load_ts: _dt.datetime | None = None
    existing: dict[str, DataFrame] = field(default_factory=dict)
    num_partitions: int | None = None
    calendar_start: str = CALENDAR_START
    calendar_days: int = CALENDAR_DAYS
    materialize_staging: bool = True

    @property
    def spark(self) -> SparkSession:
        return self.postings.sparkSession

    @cached_property
    def batches(self) -> DataFrame:
        return number_batches(self.postings, self.keep_empty, self.first_load_id, self.load_ts)

    @cached_property
    def _totals(self) -> Row:
        accepted = self.batches.agg(
            F.count(F.lit(1)).alias("batches"),
            F.max(F.when(F.col("accepted"), F.col("load_id"))).alias("last_accepted"),
            F.sum(F.when(F.col("accepted"), F.col("staged_rows"))).alias("staged_rows"),
        )
        return accepted.first()

    @property
    def batch_count(self) -> int:
        return self._totals.batches

    @property
    def staged_rows(self) -> int:
        """Staging rows of all accepted batches."""
        return self._totals.staged_rows or 0

    @cached_property
    def accepted_batches(self) -> DataFrame:
        return self.batches.where("accepted").select("source_file", "load_id", "load_ts")

    @cached_property
    def staging_rows(self) -> DataFrame:
        """Staging rows of every accepted batch, with ``load_id`` and ``load_ts`` (not written).

        ``posting_no`` numbers the posting records. It may differ each time the rows are computed, so
        only a written copy can be joined on it.
        """
        tagged = self.postings.join(self.accepted_batches, "source_file").withColumn("posting_no", F.monotonically_increasing_id())
        return flatten_postings(
            tagged, keep_empty=self.keep_empty, carry=("source_file", "record_no", "posting_no", "load_id", "load_ts")
        )

    @cached_property
    def staging(self) -> DataFrame:
        """The staging rows written once as a Parquet table below the checkpoint folder.

        Used when several loads read staging (a full run, or a fact with its dimensions): each
        then scans only the columns it needs instead of re-reading and re-exploding the postings.
        """
        if not self.materialize_staging:
            return self.staging_rows
        path = f"{scratch_dir(self.spark, 'staging')}/staging"
        self.staging_rows.write.mode("overwrite").option("compression", "zstd").parquet(path)
        return self.spark.read.parquet(path)

    def _staged(self) -> DataFrame:
        return self.__dict__.get("staging", self.staging_rows)

    @property
    def last_accepted_load_id(self) -> int | None:
        return self._totals.last_accepted

    def staging_table(self) -> DataFrame:
        """What the staging table holds after the run: the last accepted batch's rows."""
        last = self.last_accepted_load_id
        rows = self._staged().where(F.col("load_id") == F.lit(last if last is not None else -1))
        return rows.select(*STAGING_COLUMNS)

    @cached_property
    def _dimension_appends(self) -> dict[str, DataFrame]:
        return {}

    def compute_dimensions(self, tables, staged: DataFrame | None = None) -> None:
        """Compute the appends of the given dimensions that are not known yet, in one pass.

        ``staged`` is a written copy of the staging rows to read instead.
        """
        missing = [DIMENSIONS_BY_TABLE[t] for t in tables if t not in self._dimension_appends]
        if missing:
            self._dimension_appends.update(
                load_dimensions(self._staged() if staged is None else staged, missing, self.existing, self.null_safe, self.num_partitions)
            )

    def dimension(self, table: str) -> DataFrame:
        """Members this run appends to a dimension."""
        self.compute_dimensions([table])
        return self._dimension_appends[table]

    def full_dimension(self, table: str) -> DataFrame:
        appended = self.dimension(table)
        current = self.existing.get(table)
        return appended if current is None else current.select(*appended.columns).unionByName(appended)

    @cached_property
    def _fact_appends(self) -> dict[str, DataFrame]:
        return {}

    def fact(self, table: str) -> DataFrame:
        """Rows this run appends to a fact table.

        Unless staging is written already, only the columns that the fact and its dimensions need are.
        """
        if table not in self._fact_appends:
            spec = FACTS_BY_TABLE[table]
            staged = self.__dict__.get("staging") if self.materialize_staging else None
            if staged is None:
                staged = materialize(self.staging_rows.select(*staged_columns(spec)))
            self.compute_dimensions([lk.dimension for lk in spec.lookups], staged)
            dims = {lk.dimension: self.full_dimension(lk.dimension) for lk in spec.lookups}
            self._fact_appends[table] = load_fact(
                staged, spec, dims, self.existing.get(table), self.null_safe, self.num_partitions
            )
        return self._fact_appends[table]

    def full_fact(self, table: str) -> DataFrame:
        appended = self.fact(table)
        current = self.existing.get(table)
        return appended if current is None else current.select(*appended.columns).unionByName(appended)

    def prepare(self, max_parallel: int = 6) -> "StarLoad":
        """Compute the dimensions (in one pass), then both facts side by side.

        The two fact loads do not depend on each other, so their Spark jobs are submitted
        concurrently instead of one after another.
        """
        # Stage once before the concurrent readers start.
        _ = self.staging
        self.compute_dimensions([d.table for d in DIMENSIONS])
        with ThreadPoolExecutor(max_workers=max_parallel) as pool:
            list(pool.map(self.fact, [f.table for f in FACTS]))
        return self

    def calendar(self) -> DataFrame:
        return build_dim_date(self.spark, self.calendar_start, self.calendar_days, self.load_ts)

    def table(self, name: str) -> DataFrame:
        """A star table as it stands after the run."""
        if name == STAGING_TABLE:
            return self.staging_table()
        if name == DATE_TABLE:
            return self.calendar()
        if name in DIMENSIONS_BY_TABLE:
            return self.full_dimension(name)
        return self.full_fact(name)

    def row_counts(self) -> DataFrame:
        """One row per star table with its row count after the run."""
        self.prepare()
        last = self.last_accepted_load_id
        staged = self.batches.where(F.col("load_id") == F.lit(last if last is not None else -1))
        parts = [
            staged.agg(F.coalesce(F.sum("staged_rows"), F.lit(0)).cast("long").alias("row_count")).select(
                F.lit(STAGING_TABLE).alias("table_name"), "row_count"
            )
        ]
        for name in STAR_TABLES[1:]:
            if name == DATE_TABLE:
                parts.append(
                    self.spark.range(1).select(
                        F.lit(DATE_TABLE).alias("table_name"), F.lit(self.calendar_days).cast("long").alias("row_count")
                    )
                )
                continue
            parts.append(
                self.table(name).agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
                    F.lit(name).alias("table_name"), "row_count"
                )
            )
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def dimension_tables() -> list[str]:
    return [d.table for d in DIMENSIONS]


def fact_tables() -> list[str]:
    return [f.table for f in FACTS]


def run_load(
    warehouse,
    postings: DataFrame,
    first_load_id: int | None = None,
    load_ts: _dt.datetime | None = None,
    keep_empty: bool = False,
    null_safe: bool = False,
    stop_after: int | None = None,
) -> StarLoad:
    """Load consecutive batches into ``warehouse`` (a :class:`starforge.sources.warehouse.Warehouse`).

    Records every batch's load id and load time before writing (a replay of a logged load id
    reuses its logged time), replaces staging, appends the six dimensions and then the two facts
    as partitions of their load ids, writes the calendar once, and logs each batch ``complete``
    (or ``rejected``) after the ninth write. ``stop_after`` interrupts the load after that many
    writes, leaving a partial load that a rerun under the same load ids repairs.
    """
    from starforge.sources.warehouse import WRITE_ORDER, LoadInterrupted

    first = first_load_id or warehouse.next_load_id()
    logged = warehouse.logged_load_time(first) if first_load_id else None
    ts = logged or load_ts or default_load_ts()
    load = StarLoad(
        postings,
        keep_empty=keep_empty,
        null_safe=null_safe,
        first_load_id=first,
        load_ts=ts,
        existing=warehouse.existing_tables(before_load_id=first),
    )
    batches = load.batches
    last = first + load.batch_count - 1
    run = f"{first}-{last}"
    now = F.lit(default_load_ts()).cast("timestamp_ntz")
    warehouse.append_log(
        batches.select("load_id", "source_file", "load_ts", F.lit("started").alias("status"),
                       F.lit(0).alias("writes_done"), now.alias("logged_at"), F.lit(run).alias("run"))
    )
    seconds = dict.fromkeys(LOAD_STAGES, 0.0)

    @contextmanager
    def timed(stage: str) -> Iterator[None]:
        began = time.monotonic()
        yield
        seconds[stage] += time.monotonic() - began

    with timed("staging"):
        _ = load.staging
    # A load that stops early works out only what it is going to write.
    planned = WRITE_ORDER[:stop_after]
    with timed("dimensions"):
        load.compute_dimensions([t for t in dimension_tables() if t in planned])
    with timed("facts"):
        if any(t in planned for t in fact_tables()):
            load.prepare()
    for stage in LOAD_STAGES:
        # The tables of a stage don't depend on each other, so they are written side by side.
        with timed(stage), ThreadPoolExecutor(max_workers=len(WRITE_ORDER)) as pool:
            list(pool.map(lambda table: _write_table(warehouse, load, table, run), [t for t in planned if _stage_of(t) == stage]))
    if stop_after is not None:
        raise LoadInterrupted(f"stopped after {len(planned)} writes")
    warehouse.write_calendar(load.calendar())
    written = _rows_written(load)
    outcomes = batches.select(
        "load_id",
        "source_file",
        "load_ts",
        F.when(F.col("accepted"), F.lit("complete")).otherwise(F.lit("rejected")).alias("status"),
        F.lit(len(WRITE_ORDER)).alias("writes_done"),
        now.alias("logged_at"),
        F.lit(run).alias("run"),
    )
    stages = F.array(*[F.struct(F.lit(s).alias("stage"), F.lit(written[s]).alias("n"), F.lit(seconds[s]).alias("seconds")) for s in LOAD_STAGES])
    measured = (
        batches.agg(F.min("load_id").alias("load_id"), F.min("load_ts").alias("load_ts"), F.min("file_modified").alias("oldest_file"))
        .where("load_id is not null")
        .select("*", F.explode(stages).alias("s"))
        .select("load_id", "load_ts", F.lit("measured").alias("status"), now.alias("logged_at"), F.lit(run).alias("run"),
                "oldest_file", "s.stage", F.col("s.n").alias("rows_written"), "s.seconds")
    )
    warehouse.append_log(outcomes.unionByName(measured, allowMissingColumns=True))
    return load


def _stage_of(table: str) -> str:
    return "staging" if table == STAGING_TABLE else "dimensions" if table in DIMENSIONS_BY_TABLE else "facts"


def _write_table(warehouse, load: StarLoad, table: str, run: str) -> None:
    """Write what a run adds to a table."""
    if table != STAGING_TABLE:
        warehouse.write_loads(table, load.dimension(table) if table in DIMENSIONS_BY_TABLE else load.fact(table), run)
    elif load.last_accepted_load_id is not None:
        # A run whose batches were all rejected leaves staging as the last good batch left it.
        warehouse.replace_staging(load.staging_table())


def _rows_written(load: StarLoad) -> dict[str, int]:
    """Rows that a run has added per stage, for staging those of all its batches."""
    added = [load.dimension(t) for t in dimension_tables()] + [load.fact(t) for t in fact_tables()]
    stages = [rows.select(F.lit(_stage_of(t)).alias("stage")) for t, rows in zip(dimension_tables() + fact_tables(), added)]
    counts = {r.stage: r["count"] for r in reduce(DataFrame.unionByName, stages).groupBy("stage").count().collect()}
    return dict.fromkeys(LOAD_STAGES, 0) | counts | {"staging": load.staged_rows}


def warehouse_row_counts(warehouse) -> DataFrame:
    """One row per star table with the row count readers see (completed loads only)."""
    spark = warehouse.spark
    rows = []
    for name in STAR_TABLES:
        df = warehouse.read(name)
        rows.append((name, 0 if df is None else df.count()))
    return spark.createDataFrame(rows, "table_name string, row_count bigint")
