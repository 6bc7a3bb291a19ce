"""Read raw service responses from the landing zone, where a fetcher saves one file per response.

Each file name starts with its request or poll number, and the file's modification time is used as
the fetch timestamp. Expected layout::

    indicator_responses/metric=gdp_ppp/year=2024/17.json
    wage_responses/metric=minimum_wage/year=2024/3.csv
    price_quotes/905.json
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

# Table name -> (ID column parsed from the file name, schema of the body and partition columns).
LANDED_TABLES = {
    "indicator_responses": ("response_id", "body string, metric string, year int"),
    "wage_responses": ("response_id", "body string, metric string, year int"),
    "price_quotes": ("quote_id", "body string"),
}


def read_landed_files(
    reader: DataFrameReader | DataStreamReader, table: str, path: str
) -> DataFrame:
    """Read each non-empty file under ``path`` as one row with the input table's columns."""
    id_column, schema = LANDED_TABLES[table]
    file_name = F.col("_metadata.file_name")
    file_id = F.coalesce(
        F.regexp_extract(file_name, r"^\d+", 0).try_cast("bigint"),
        F.raise_error(
            F.concat(
                F.lit("The name of a landed file must start with its number: "),
                file_name,
            )
        ),
    )
    raw_df = reader.schema(schema).option("wholetext", True).format("text").load(path)
    return raw_df.withColumns(
        {id_column: file_id, "fetched_at": F.col("_metadata.file_modification_time")}
    )
