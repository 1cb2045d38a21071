"""Nested postings to flat staging rows, and checks of staging values against the declared types.

All of it is projection and ``posexplode``: no shuffle, and the Parquet scan reads only the
nested fields that are selected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.model import ADVERT_FIELDS, APPLICANT_FIELDS, DECLARED_LENGTHS, POSTING_COLUMNS, STAGING_COLUMNS


def advert_columns() -> list[Column]:
    """The advert struct's fields as ``adverts_*`` columns (NULL when the struct is NULL)."""
    return [F.col("adverts").getField(field).alias(name) for name, field in ADVERT_FIELDS.items()]


def applicant_count(c: str = "applicants") -> Column:
    """Elements of the applicants array, NULL elements included; 0 when empty, NULL when NULL."""
    arr = F.col(c)
    return F.when(arr.isNotNull(), F.size(arr)).cast("int")


def flatten_postings(
    postings: DataFrame,
    keep_empty: bool = False,
    carry: Sequence[str] = ("source_file", "record_no"),
) -> DataFrame:
    """One staging row per applicants element, with ``element_no`` its 0-based index.

    NULL or empty arrays give no row unless ``keep_empty`` is set; then such a posting gives one
    row whose ``element_no`` and applicant columns are NULL. A NULL element gives a row with
    NULL applicant fields. ``carry`` columns of the input are kept in front.
    """
    explode = F.posexplode_outer if keep_empty else F.posexplode
    carried = [c for c in carry if c in postings.columns]
    # Lift the advert fields before exploding, so later projections can prune unused columns
    # and nested fields all the way down to the scan.
    lifted = postings.select(*carried, *POSTING_COLUMNS, *advert_columns(), "applicants")
    exploded = lifted.select(
        *carried,
        *POSTING_COLUMNS,
        *ADVERT_FIELDS,
        explode("applicants").alias("element_no", "_applicant"),
    )
    return exploded.select(
        *carried,
        F.col("element_no").cast("int").alias("element_no"),
        *POSTING_COLUMNS,
        *ADVERT_FIELDS,
        *[F.col("_applicant").getField(field).alias(name) for name, field in APPLICANT_FIELDS.items()],
    )


def one_row_per_posting(staging: DataFrame) -> DataFrame:
    """The first staging row of every posting record, for work on posting and advert fields only."""
    return staging.where(F.coalesce("element_no", F.lit(0)) == 0)


def advert_fields(postings: DataFrame) -> DataFrame:
    """One row per posting record with the advert struct lifted into flat columns."""
    return postings.select(
        "source_file",
        "record_no",
        *POSTING_COLUMNS,
        *advert_columns(),
        applicant_count().alias("applicant_count"),
    )


def staging_violations(staging: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per staging row and column whose text is longer than declared.

    Length counts Unicode code points as stored. NULLs never violate.
    """
    checks = F.array(
        *[
            F.when(
                F.char_length(F.col(c)) > n,
                F.struct(F.lit(c).alias("column_name"), F.char_length(F.col(c)).cast("int").alias("char_length")),
            )
            for c, n in DECLARED_LENGTHS.items()
        ]
    )
    found = F.filter(checks, lambda v: v.isNotNull())
    return (
        staging.select(*keys, found.alias("_v"))
        .where(F.size("_v") > 0)
        .select(*keys, F.explode("_v").alias("_v"))
        .select(*keys, "_v.column_name", "_v.char_length")
    )


def too_long(c: str) -> Column:
    """True when a staging column's text exceeds its declared length."""
    return F.coalesce(F.char_length(F.col(c)) > DECLARED_LENGTHS[c], F.lit(False))


def row_too_long(columns: Sequence[str] = STAGING_COLUMNS) -> Column:
    """True when any declared-length column of a staging row is too long."""
    flags = [too_long(c) for c in columns if c in DECLARED_LENGTHS]
    out = flags[0]
    for f in flags[1:]:
        out = out | f
    return out


def posting_rejects_batch(keep_empty: bool = False) -> Column:
    """True when a posting record would put over-long text into staging.

    Evaluated on the nested record, without exploding: the posting's own text counts when it
    yields at least one staging row, and each element's names count for that element's row.
    """
    posting_long = [
        F.coalesce(F.char_length(F.col(c)) > DECLARED_LENGTHS[c], F.lit(False)) for c in POSTING_COLUMNS
    ] + [
        F.coalesce(F.char_length(F.col("adverts").getField(field)) > DECLARED_LENGTHS[name], F.lit(False))
        for name, field in ADVERT_FIELDS.items()
        if name in DECLARED_LENGTHS
    ]
    any_posting = posting_long[0]
    for f in posting_long[1:]:
        any_posting = any_posting | f
    elements = F.coalesce(applicant_count(), F.lit(0))
    has_rows = F.lit(True) if keep_empty else elements > 0
    names_long = F.coalesce(
        F.exists(
            "applicants",
            lambda e: F.coalesce(F.char_length(e.getField("firstName")) > DECLARED_LENGTHS["applicants_firstname"], F.lit(False))
            | F.coalesce(F.char_length(e.getField("lastName")) > DECLARED_LENGTHS["applicants_lastname"], F.lit(False)),
        ),
        F.lit(False),
    )
    return (has_rows & any_posting) | names_long


def staged_row_count(keep_empty: bool = False) -> Column:
    """Number of staging rows a posting record yields."""
    elements = F.coalesce(applicant_count(), F.lit(0))
    return F.greatest(elements, F.lit(1)) if keep_empty else elements


def conform_staging(staging: DataFrame) -> DataFrame:
    """Raise if any staging text exceeds its declared length; otherwise return the rows typed.

    Uses ``raise_error`` inside the plan, so it holds whether ANSI mode is on or off.
    """
    cols = []
    for field in staging.schema.fields:
        c = F.col(field.name)
        if field.name in DECLARED_LENGTHS:
            n = DECLARED_LENGTHS[field.name]
            c = F.when(
                F.char_length(c) > n, F.raise_error(F.lit(f"{field.name} longer than {n} characters"))
            ).otherwise(c).cast("string").alias(field.name)
        cols.append(c)
    return staging.select(*cols)
