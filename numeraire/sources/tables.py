"""The eight input tables and their declared schemas."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from functools import lru_cache

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from numeraire.errors import MissingColumnsError
from numeraire.locations import Location
from numeraire.sinks.table import Table
from numeraire.sources.landing import LANDED_TABLES, read_landed_files

_RESPONSE_SCHEMA = (
    "response_id bigint, metric string, year int, fetched_at timestamp_ntz, body string"
)

SCHEMAS = {
    "areas": "area_code string, display_name string, currency string, is_union boolean",
    "gold_prices": "price_id bigint, year int, usd_per_oz double, usd_per_kg double",
    "price_quotes": "quote_id bigint, fetched_at timestamp_ntz, body string",
    "indicator_responses": _RESPONSE_SCHEMA,
    "wage_responses": _RESPONSE_SCHEMA,
    "country_bronze": (
        "row_id bigint, country_iso3_code string, minimum_wage double, average_wage double, "
        "gdp_ppp_dollars double, gdp_ppp_per_capita_dollars double, "
        "current_account_balance_dollars double, year int, country_name string"
    ),
    "indicator_observations": (
        "obs_id bigint, metric string, area_code string, year int, obs_value double, "
        "published_at timestamp_ntz, loaded_at timestamp_ntz"
    ),
    "wage_observations": (
        "obs_id bigint, metric string, ref_area string, unit_measure string, sex string, "
        "pay_period string, price_base string, year int, obs_value double, obs_status string, "
        "published_at timestamp_ntz, loaded_at timestamp_ntz"
    ),
}

CATALOG_PREFIX = "catalog:"

# On-disk sizes of response bodies: the minimum that justifies a task, and the maximum for one row group.
MIN_BYTES_PER_PARSE_TASK = 128 * 2**10
ROW_GROUP_BYTES = 128 * 2**20


def get_column_types(table: str) -> dict[str, str]:
    return dict(column.split(" ") for column in SCHEMAS[table].split(", "))


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns, cast them to their declared types and replace NaN with null."""
    select_exprs = []
    for name, data_type in get_column_types(table).items():
        cast_expr = f"CAST({name} AS {data_type})"
        select_exprs.append(
            f"nanvl({cast_expr}, NULL) AS {name}"
            if data_type == "double"
            else f"{cast_expr} AS {name}"
        )
    return df.selectExpr(*select_exprs)


@lru_cache(256)
def _read_parquet_columns(
    spark: SparkSession, uri: str, modified_at: float
) -> list[str] | None:
    """Return the column names, or None if the directory has no files.

    Schema inference runs a Spark job, so the result is cached until the files change.
    """
    try:
        return spark.read.parquet(uri).columns
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return None


class InputTables:
    """Reads each input table from a single source, or from the first of several directories that contains it.

    A source is a directory with a ``<table>.parquet`` file or directory per table, or ``catalog:<database>``.
    In a directory, responses and quotes may instead be raw files under ``<table>/`` (see
    :mod:`numeraire.sources.landing`), and any other ``<table>/`` may be a versioned table written by a job.
    If ``fetched_before`` is set, responses fetched in that year or later are filtered out.

    Reading a table that lacks a declared column raises ``MissingColumnsError``.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str | Sequence[str],
        fetched_before: int | None = None,
    ):
        sources = list(
            map(str, source if isinstance(source, (list, tuple)) else [source])
        )
        self.spark = spark
        self._fetched_before = fetched_before
        self._database = (
            sources[0].removeprefix(CATALOG_PREFIX)
            if sources[0].startswith(CATALOG_PREFIX)
            else None
        )
        self.folders = [Location(spark, folder) for folder in sources]

    def read(self, table: str) -> DataFrame:
        return self._load(self.spark.read, table)

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a stream that picks up files as they are added."""
        # By default Spark silently skips files more than a week older than the newest one it has seen.
        reader = self.spark.readStream.option("maxFileAge", "36500d")
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return self._load(reader, table)

    def size(self, table: str) -> int:
        """Return the table's on-disk size in bytes, or 0 if the catalog has no location for it."""
        location = self._files(table)
        return location.size() if location else 0

    def fingerprint(self, *tables: str) -> str | None:
        """Return a hash that changes when the tables' files change, or None if any location is unknown."""
        locations = [self._files(table) for table in tables]
        if not all(locations):
            return None
        file_stats = [
            (location.uri, location.size(), location.modified_at())
            for location in locations
            if location.exists()
        ]
        return hashlib.sha256(
            repr([file_stats, self._fetched_before]).encode()
        ).hexdigest()

    def _load(
        self, reader: DataFrameReader | DataStreamReader, table: str
    ) -> DataFrame:
        if self._database:
            df = reader.table(f"{self._database}.{table}")
            _require_columns(table, df.columns)
        elif (location := self._files(table)).uri.endswith(f"/{table}"):
            df = read_landed_files(reader, table, location.uri)
        else:
            _require_columns(
                table,
                _read_parquet_columns(
                    self.spark,
                    location.uri,
                    location.exists() and location.modified_at(),
                ),
            )
            parent, _, name = location.uri.rpartition("/")
            # A streaming source accepts a single file only if its path is a glob pattern.
            path = (
                f"{parent}/{{{name}}}"
                if isinstance(reader, DataStreamReader)
                else location.uri
            )
            df = reader.schema(SCHEMAS[table]).parquet(path)
        df = conform_to_schema(df, table)
        if table not in LANDED_TABLES:
            return df
        if self._fetched_before:
            df = df.where(f"fetched_at < TIMESTAMP_NTZ '{self._fetched_before}-01-01'")
        return self._spread(df, table)

    def _spread(self, responses: DataFrame, table: str) -> DataFrame:
        """Repartition responses for parallel parsing if the table may have fewer row groups than there are cores.

        Parsing a body costs far more than shuffling it. Large tables are parsed without a shuffle.
        """
        table_bytes = self.size(table)
        num_cores = self.spark.sparkContext.defaultParallelism
        num_partitions = min(num_cores, table_bytes // MIN_BYTES_PER_PARSE_TASK)
        return (
            responses.repartition(num_partitions)
            if num_partitions > 1 + table_bytes // ROW_GROUP_BYTES
            else responses
        )

    def _files(self, table: str) -> Location | None:
        if self._database:
            return self._catalog_files(f"{self._database}.{table}")
        for folder in self.folders:
            if (parquet_path := folder / f"{table}.parquet").exists():
                return parquet_path
            if (table_dir := folder / table).exists():
                return (
                    table_dir
                    if table in LANDED_TABLES
                    else Table(table_dir).current.location
                )
        return parquet_path

    def _catalog_files(self, qualified_name: str) -> Location | None:
        if not self.spark.catalog.tableExists(qualified_name):
            return None
        details = self.spark.sql(
            "DESCRIBE TABLE EXTENDED IDENTIFIER(?)", [qualified_name]
        )
        location_row = details.where(F.col("col_name") == "Location").first()
        return Location(self.spark, location_row.data_type) if location_row else None


def _require_columns(table: str, actual_columns: list[str] | None) -> None:
    """Raise if a declared column is missing, since reading with an explicit schema would fill it with nulls."""
    missing = [
        name
        for name in get_column_types(table)
        if actual_columns is not None and name not in map(str.lower, actual_columns)
    ]
    if missing:
        raise MissingColumnsError(f"{table} lacks the columns {', '.join(missing)}")
