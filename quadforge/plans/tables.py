"""Jobs that publish relational tables as statements and query them as a graph."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.terms import Literal
from ..operators.mapping import TD, to_quads
from ..operators.patterns import match_all
from ..sources.tables import read_table
from .base import write_and_read

# Table, key column and foreign keys (column -> referenced table) to publish.
PUBLISHED_TABLES = [
    ("customer", "c_custkey", {"c_nationkey": "nation"}),
    ("nation", "n_nationkey", {"n_regionkey": "region"}),
    ("region", "r_regionkey", {}),
    ("orders", "o_orderkey", {"o_custkey": "customer"}),
]


def table_statements(spark: SparkSession, data_dir: str, tables=PUBLISHED_TABLES) -> DataFrame:
    """Statements of the published tables, one subject per row, default graph."""
    parts = [to_quads(read_table(spark, data_dir, t), t, key, fks) for t, key, fks in tables]
    return reduce(lambda a, b: a.unionByName(b), parts)


def publish_tables_as_statements(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Turn customer, nation, region and orders rows into statements and write them.

    Returns the written statements table.
    """
    return write_and_read(table_statements(spark, data_dir), spark, "publish_tables_as_statements",
                          "statements", out_dir)


def customers_in_region(statements: DataFrame, segment: str, region: str) -> DataFrame:
    """Customers of a market segment whose nation lies in a region, as a graph pattern."""
    patterns = [
        ("?c", TD + "c_mktsegment", "?seg"),
        ("?c", TD + "c_name", "?customer_name"),
        ("?c", TD + "c_nationkey", "?n"),
        ("?n", TD + "n_name", "?nation_name"),
        ("?n", TD + "n_regionkey", "?r"),
        ("?r", TD + "r_name", "?region_name"),
    ]
    params = {"seg": Literal(segment), "region_name": Literal(region)}
    sol = match_all(statements, patterns, params)
    return sol.select(F.col("customer_name.lex").alias("customer_name"),
                      F.col("nation_name.lex").alias("nation_name"))


def flagship_building_asia(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers of segment BUILDING in region ASIA with their nation, via statements."""
    return customers_in_region(table_statements(spark, data_dir), "BUILDING", "ASIA")


# The same question asked of the original tables; a null name gives no statement, so no match.
FLAGSHIP_BUILDING_ASIA_SQL = """
SELECT c.c_name AS customer_name, n.n_name AS nation_name
FROM customer c JOIN nation n ON c.c_nationkey = n.n_nationkey
JOIN region r ON n.n_regionkey = r.r_regionkey
WHERE c.c_mktsegment = 'BUILDING' AND r.r_name = 'ASIA' AND c.c_name IS NOT NULL AND n.n_name IS NOT NULL
"""
