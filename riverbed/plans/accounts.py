"""Account table jobs over its wide-column cells and column catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.operators.filters import non_empty_map
from riverbed.plans.shop import shoppers
from riverbed.session import use_utc
from riverbed.sinks.wide import column_cells
from riverbed.sources.tables import read_table
from riverbed.sources.wide import family_maps, fixed_columns, latest_cells, typed_columns

FAMILY = "cf"
FIXED_QUALIFIERS = ["id", "account", "password"]


def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "account_cells")


def account_cells_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current version of every cell."""
    return latest_cells(_cells(spark, data_dir))


def account_family_maps(spark: SparkSession, data_dir: str, family: str = FAMILY) -> DataFrame:
    """Each account row of one family as a qualifier -> value map."""
    return family_maps(_cells(spark, data_dir), family)


def account_fixed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account rows through a fixed text schema: row key, id, account, password."""
    return fixed_columns(_cells(spark, data_dir), FAMILY, FIXED_QUALIFIERS)


def catalog_schema(catalog: DataFrame) -> list[tuple[str, str]]:
    """(qualifier, type name) pairs in column order.

    The catalog describes columns, not data: it has one row per column of the
    table, so reading it on the driver is reading metadata.
    """
    rows = catalog.orderBy("position").select("qualifier", "type_name").collect()
    return [(r["qualifier"], r["type_name"]) for r in rows]


def account_typed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account rows through the typed schema named in the catalog at run time."""
    schema = catalog_schema(read_table(spark, data_dir, "cell_catalog"))
    return typed_columns(_cells(spark, data_dir), FAMILY, schema)


def row_messages(cells: DataFrame, family: str = FAMILY) -> DataFrame:
    """One JSON message per row: qualifier -> latest value as a JSON string."""
    maps = family_maps(cells, family)
    return maps.where(non_empty_map(F.col("cells"))).select("row_key", F.to_json("cells").alias("value"))


def wide_cells_to_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account rows exported as JSON messages, one per row with cells."""
    return row_messages(_cells(spark, data_dir))


def name_cells(users: DataFrame) -> DataFrame:
    """One cell per user name: row key = name, family cf1, qualifier name."""
    return column_cells(users, F.col("name"), "cf1", "name", F.col("name"))


def shopper_names_to_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user table's name column copied into a wide-column table.

    The user table is the current shopper set of the users topic.
    """
    use_utc(spark)
    users = shoppers(read_table(spark, data_dir, "shopper_log")).select(F.col("user_name").alias("name"))
    return name_cells(users)


# ---------------------------------------------------------------- the results stated in SQL (DuckDB)

_LATEST_SQL = """
WITH latest AS (
  SELECT row_key, family, qualifier, cell_value, version FROM account_cells
  QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC) = 1
)"""

LATEST_CELLS_SQL = _LATEST_SQL + " SELECT * FROM latest"

FAMILY_MAPS_SQL = _LATEST_SQL + """
SELECT row_key, map_from_entries(list(struct_pack(k := qualifier, v := cell_value) ORDER BY qualifier)) AS cells
FROM latest WHERE family = 'cf' GROUP BY row_key"""

FIXED_COLUMNS_SQL = _LATEST_SQL + """
SELECT row_key,
       max(CASE WHEN qualifier = 'id' THEN cell_value END) AS id,
       max(CASE WHEN qualifier = 'account' THEN cell_value END) AS account,
       max(CASE WHEN qualifier = 'password' THEN cell_value END) AS password
FROM latest WHERE family = 'cf' GROUP BY row_key"""

TYPED_COLUMNS_SQL = _LATEST_SQL + r""", p AS (
  SELECT row_key,
         max(CASE WHEN qualifier = 'id' THEN cell_value END) AS id,
         max(CASE WHEN qualifier = 'account' THEN cell_value END) AS account,
         max(CASE WHEN qualifier = 'password' THEN cell_value END) AS password,
         max(CASE WHEN qualifier = 'age' THEN cell_value END) AS age,
         max(CASE WHEN qualifier = 'balance' THEN cell_value END) AS balance,
         max(CASE WHEN qualifier = 'opened' THEN cell_value END) AS opened,
         max(CASE WHEN qualifier = 'active' THEN cell_value END) AS active,
         max(CASE WHEN qualifier = 'last_seen' THEN cell_value END) AS last_seen,
         max(CASE WHEN qualifier = 'nickname' THEN cell_value END) AS nickname
  FROM latest WHERE family = 'cf' GROUP BY row_key
)
SELECT row_key,
       CASE WHEN regexp_full_match(id, '[+-]?[0-9]+') THEN TRY_CAST(id AS BIGINT) END AS id,
       account, password,
       CASE WHEN regexp_full_match(age, '[+-]?[0-9]+') THEN TRY_CAST(age AS SMALLINT) END AS age,
       CASE WHEN regexp_full_match(balance, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(balance AS DOUBLE) END AS balance,
       CASE WHEN regexp_full_match(opened, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(opened AS DATE) END AS opened,
       CASE lower(active) WHEN 'true' THEN true WHEN 'false' THEN false END AS active,
       CASE WHEN regexp_full_match(last_seen, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN try_strptime(last_seen, '%Y-%m-%d %H:%M:%S') END AS last_seen,
       nickname
FROM p"""

ROW_MESSAGES_SQL = _LATEST_SQL + """
SELECT row_key, CAST(to_json(map_from_entries(list(struct_pack(k := qualifier, v := cell_value) ORDER BY qualifier)))
                     AS VARCHAR) AS value
FROM latest WHERE family = 'cf' GROUP BY row_key"""

NAME_CELLS_SQL = """
SELECT rec_key AS row_key, 'cf1' AS family, 'name' AS qualifier, rec_key AS value FROM (
  SELECT rec_key, rec_value, row_number() OVER (PARTITION BY rec_key ORDER BY rec_offset DESC) AS rn
  FROM shopper_log
  WHERE rec_key IS NOT NULL
    AND (rec_value IS NULL OR rec_value = '' OR (json_valid(rec_value) AND json_type(rec_value) = 'OBJECT'))
) WHERE rn = 1 AND rec_value IS NOT NULL AND rec_value <> ''"""
