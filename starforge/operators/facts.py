"""Append-only facts: swap natural keys for surrogate keys, deduplicate per batch, number.

Texts of a posting are looked up once per posting, however many applicants it has. Applications
look up their applicant only and take the posting's keys by its number, so that no posting text is
shuffled per application. The lookups are plain left equi-joins; adaptive execution turns a join
into a broadcast only when it measures the dimension small, and splits skewed partitions otherwise.
Calendar keys are computed from the epoch seconds, since the calendar numbers its days by offset.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.dates import date_key
from starforge.model import APPLICANT_FIELDS, CALENDAR_DAYS, CALENDAR_START, DIMENSIONS_BY_TABLE, DimensionSpec, FactSpec
from starforge.operators.dimensions import all_present, key_match
from starforge.operators.flatten import one_row_per_posting
from starforge.operators.keys import assign_surrogate_keys, max_key


def lookup_keys(
    rows: DataFrame, dimension: DataFrame, spec: DimensionSpec, key_col: str, null_safe: bool = False
) -> DataFrame:
    """Left-join ``rows`` to ``dimension`` on the natural key, adding its surrogate key as ``key_col``.

    A natural key with a NULL part finds no member unless ``null_safe`` is set.
    """
    names = [f"_lk_{key_col}_{i}" for i in range(len(spec.target_cols))]
    dim = dimension.select(
        F.col(spec.id_col).alias(key_col), *[F.col(t).alias(n) for t, n in zip(spec.target_cols, names)]
    )
    if not null_safe:
        dim = dim.where(all_present(names))
    joined = rows.join(dim, key_match(rows, dim, list(spec.source_cols), names, null_safe), "left")
    return joined.drop(*names)


def staged_columns(spec: FactSpec) -> list[str]:
    """The staging columns that a fact and the dimensions it refers to are made from."""
    natural = [c for lk in spec.lookups for c in DIMENSIONS_BY_TABLE[lk.dimension].source_cols]
    return list(dict.fromkeys(["posting_no", "element_no", "load_id", "load_ts", *natural, spec.date_source, spec.measure_source]))


def fact_rows(
    staging: DataFrame,
    spec: FactSpec,
    dimensions: Mapping[str, DataFrame],
    null_safe: bool = False,
    calendar_start: str = CALENDAR_START,
    calendar_days: int = CALENDAR_DAYS,
) -> DataFrame:
    """Fact rows, repeats included: ``load_id``, ``load_ts``, the fact's key columns and measure.

    ``staging`` carries ``posting_no``, which is the same for all rows of one posting record.
    """
    values = {
        spec.date_source: date_key(spec.date_source, calendar_start, calendar_days).alias(spec.date_col),
        spec.measure_source: F.col(spec.measure_source).alias(spec.measure_col),
    }

    def with_keys(rows: DataFrame, carried: list[str], per_applicant: bool) -> DataFrame:
        """``carried`` and the keys and values that come from the posting, or from its applicants."""
        lookups = [lk for lk in spec.lookups if DIMENSIONS_BY_TABLE[lk.dimension].applicant_rows_only == per_applicant]
        natural = dict.fromkeys(c for lk in lookups for c in DIMENSIONS_BY_TABLE[lk.dimension].source_cols)
        own = [value for source, value in values.items() if (source in APPLICANT_FIELDS) == per_applicant]
        rows = rows.select(*carried, *natural, *own)
        for lk in lookups:
            rows = lookup_keys(rows, dimensions[lk.dimension], DIMENSIONS_BY_TABLE[lk.dimension], lk.fact_col, null_safe)
        return rows.drop(*natural)

    postings = one_row_per_posting(staging)
    if not spec.applicant_rows_only:
        rows = with_keys(postings, ["load_id", "load_ts"], False)
    else:
        applications = with_keys(staging.where(F.col("element_no").isNotNull()), ["posting_no"], True)
        rows = applications.join(with_keys(postings, ["posting_no", "load_id", "load_ts"], False), "posting_no")
    return rows.select("load_id", "load_ts", *spec.columns)


def load_fact(
    staging: DataFrame,
    spec: FactSpec,
    dimensions: Mapping[str, DataFrame],
    existing: DataFrame | None = None,
    null_safe: bool = False,
    num_partitions: int | None = None,
) -> DataFrame:
    """The rows a load appends to the fact table, keys continuing the current maximum.

    Facts are distinct within a load and never checked against earlier loads. They are
    numbered by load, then by their columns in table order, NULLs last.
    """
    rows = fact_rows(staging, spec, dimensions, null_safe)
    keyed = assign_surrogate_keys(
        rows, ["load_id", *spec.columns], spec.id_col, max_key(existing, spec.id_col), num_partitions, distinct=True
    )
    return keyed.select(spec.id_col, *spec.columns, F.col("load_ts").alias("insert_date"), "load_id")
