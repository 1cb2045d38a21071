"""The job-postings data model: input schema, staging layout, declared lengths and star specs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

ADVERT_TYPE = T.StructType(
    [
        T.StructField("activeDays", T.IntegerType()),
        T.StructField("applyUrl", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("publicationDateTime", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)

APPLICANT_TYPE = T.StructType(
    [
        T.StructField("age", T.IntegerType()),
        T.StructField("applicationDate", T.LongType()),
        T.StructField("firstName", T.StringType()),
        T.StructField("lastName", T.StringType()),
    ]
)

# One posting object of a landing file, typed as the warehouse declares it.
POSTING_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("company", T.StringType()),
        T.StructField("sector", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("adverts", ADVERT_TYPE),
        T.StructField("applicants", T.ArrayType(APPLICANT_TYPE, containsNull=True)),
    ]
)

# The same shape with every leaf read as text, so quoted numbers survive parsing and can be
# checked and cast explicitly afterwards.
RAW_POSTING_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("company", T.StringType()),
        T.StructField("sector", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField(
            "adverts",
            T.StructType([T.StructField(f.name, T.StringType()) for f in ADVERT_TYPE.fields]),
        ),
        T.StructField(
            "applicants",
            T.ArrayType(
                T.StructType([T.StructField(f.name, T.StringType()) for f in APPLICANT_TYPE.fields]),
                containsNull=True,
            ),
        ),
    ]
)

POSTING_COLUMNS = ["id", "title", "company", "sector", "city"]

# Staging columns and the nested field each one is copied from.
ADVERT_FIELDS = {
    "adverts_activedays": "activeDays",
    "adverts_applyurl": "applyUrl",
    "adverts_id": "id",
    "adverts_publicationdatetime": "publicationDateTime",
    "adverts_status": "status",
}
APPLICANT_FIELDS = {
    "applicants_age": "age",
    "applicants_applicationdate": "applicationDate",
    "applicants_firstname": "firstName",
    "applicants_lastname": "lastName",
}
STAGING_COLUMNS = POSTING_COLUMNS + list(ADVERT_FIELDS) + list(APPLICANT_FIELDS)

STAGING_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in POSTING_COLUMNS]
    + [
        T.StructField("adverts_activedays", T.IntegerType()),
        T.StructField("adverts_applyurl", T.StringType()),
        T.StructField("adverts_id", T.StringType()),
        T.StructField("adverts_publicationdatetime", T.LongType()),
        T.StructField("adverts_status", T.StringType()),
        T.StructField("applicants_age", T.IntegerType()),
        T.StructField("applicants_applicationdate", T.LongType()),
        T.StructField("applicants_firstname", T.StringType()),
        T.StructField("applicants_lastname", T.StringType()),
    ]
)

# Declared varchar lengths of the staging table, in characters.
DECLARED_LENGTHS = {
    "id": 36,
    "title": 255,
    "company": 255,
    "sector": 255,
    "city": 255,
    "adverts_applyurl": 2500,
    "adverts_id": 36,
    "adverts_status": 8,
    "applicants_firstname": 255,
    "applicants_lastname": 255,
}

# The calendar: 30 * 365 days from 2009-01-01 (leap days are not added back, so the last
# days of 2038 are absent).
CALENDAR_START = "2009-01-01"
CALENDAR_DAYS = 30 * 365

STAGING_TABLE = "tbl_stg_dump_file"
DATE_TABLE = "dim_date"


@dataclass(frozen=True)
class DimensionSpec:
    """An insert-only dimension: natural key columns in staging and their names in the table."""

    table: str
    id_col: str
    source_cols: tuple[str, ...]
    target_cols: tuple[str, ...]
    # Only staging rows that carry an applicant element feed this dimension.
    applicant_rows_only: bool = False

    @property
    def name(self) -> str:
        return self.table.removeprefix("dim_")


@dataclass(frozen=True)
class Lookup:
    """A fact's reference to a dimension: which dimension and the fact column holding its key."""

    dimension: str
    fact_col: str


@dataclass(frozen=True)
class FactSpec:
    """An append-only fact: dimension lookups, one calendar lookup and one measure."""

    table: str
    id_col: str
    lookups: tuple[Lookup, ...]
    date_source: str
    date_col: str
    measure_source: str
    measure_col: str
    key_order: tuple[str, ...]
    applicant_rows_only: bool = False

    @property
    def columns(self) -> list[str]:
        return list(self.key_order) + [self.measure_col]


DIM_COMPANY = DimensionSpec("dim_company", "dim_company_id", ("company", "sector"), ("company_name", "company_sector"))
DIM_JOB = DimensionSpec("dim_job", "dim_job_id", ("id", "title"), ("id", "title"))
DIM_STATUS = DimensionSpec("dim_status", "dim_status_id", ("adverts_status",), ("status",))
DIM_LOCATION = DimensionSpec("dim_location", "dim_location_id", ("city",), ("city",))
DIM_ADVERT = DimensionSpec("dim_advert", "dim_advert_id", ("adverts_id", "adverts_applyurl"), ("id", "apply_url"))
DIM_APPLICANT = DimensionSpec(
    "dim_applicant",
    "dim_applicant_id",
    ("applicants_firstname", "applicants_lastname"),
    ("first_name", "last_name"),
    applicant_rows_only=True,
)

# Load order of the dimensions.
DIMENSIONS: tuple[DimensionSpec, ...] = (DIM_COMPANY, DIM_JOB, DIM_STATUS, DIM_LOCATION, DIM_ADVERT, DIM_APPLICANT)
DIMENSIONS_BY_TABLE = {d.table: d for d in DIMENSIONS}
DIMENSIONS_BY_NAME = {d.name: d for d in DIMENSIONS}

FACT_JOB_ADVERT = FactSpec(
    table="fact_job_advert",
    id_col="fact_job_advert_id",
    lookups=(
        Lookup("dim_advert", "dim_advert_id"),
        Lookup("dim_company", "dim_company_id"),
        Lookup("dim_job", "dim_job_id"),
        Lookup("dim_status", "dim_status_id"),
        Lookup("dim_location", "dim_location_id"),
    ),
    date_source="adverts_publicationdatetime",
    date_col="publication_date_id",
    measure_source="adverts_activedays",
    measure_col="active_days",
    key_order=(
        "dim_advert_id",
        "dim_company_id",
        "dim_job_id",
        "dim_status_id",
        "dim_location_id",
        "publication_date_id",
    ),
)

FACT_JOB_APPLICANT = FactSpec(
    table="fact_job_applicant",
    id_col="fact_job_applicant_id",
    lookups=(
        Lookup("dim_applicant", "dim_applicant_id"),
        Lookup("dim_company", "dim_company_id"),
        Lookup("dim_job", "dim_job_id"),
        Lookup("dim_location", "dim_location_id"),
    ),
    date_source="applicants_applicationdate",
    date_col="application_date_id",
    measure_source="applicants_age",
    measure_col="age",
    key_order=(
        "dim_company_id",
        "dim_job_id",
        "dim_location_id",
        "application_date_id",
        "dim_applicant_id",
    ),
    applicant_rows_only=True,
)

FACTS: tuple[FactSpec, ...] = (FACT_JOB_ADVERT, FACT_JOB_APPLICANT)
FACTS_BY_TABLE = {f.table: f for f in FACTS}

# Every table of the star, in the order reports list them.
STAR_TABLES = [STAGING_TABLE] + [d.table for d in DIMENSIONS[:2]] + [DATE_TABLE] + [
    d.table for d in DIMENSIONS[2:]
] + [f.table for f in FACTS]


def declared_columns(table: str) -> list[tuple[str, str]]:
    """A star table's columns with their declared SQL types, in order."""
    def text(staged: str) -> str:
        return f"varchar({DECLARED_LENGTHS[staged]})"

    if table == STAGING_TABLE:
        return [(f.name, text(f.name) if f.name in DECLARED_LENGTHS else f.dataType.simpleString()) for f in STAGING_SCHEMA]
    if table == DATE_TABLE:
        parts = ["day_of_week", "day_of_month", "day_of_year", "week_of_year", "month", "year"]
        inner = [("fulldate", "date"), *((part, "int") for part in parts)]
    elif table in DIMENSIONS_BY_TABLE:
        spec = DIMENSIONS_BY_TABLE[table]
        inner = [(target, text(source)) for source, target in zip(spec.source_cols, spec.target_cols)]
    else:
        spec = FACTS_BY_TABLE[table]
        inner = [(key, "bigint") for key in spec.key_order] + [(spec.measure_col, "int")]
    return [(f"{table}_id", "bigint"), *inner, ("insert_date", "timestamp_ntz")]
