"""Reading the Parquet tables a job works on, with declared schemas.

Declaring the schema of the tables a job knows lets Spark skip schema
inference (a footer read per file on large folders) and makes a file with an
unexpected layout fail at once instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_TERM = "struct<kind:string,lex:string,datatype:string,lang:string>"

# Column layouts of the tables the jobs read.
TABLE_SCHEMAS = {
    "triples": f"s {_TERM}, p string, o {_TERM}, g string",
    "changes": f"txn string, seq bigint, op string, g string, s {_TERM}, p string, o {_TERM}, logged_at timestamp",
    "outcomes": "txn string, outcome string, end_seq bigint, ended_at timestamp",
    "responses": ("resp_id bigint, endpoint string, query string, status int, content_type string, "
                  "received_at timestamp, body string"),
    "requests": "request_id bigint, endpoint string, sent_at timestamp",
    "reply_links": "resp_id bigint, request_id bigint",
    "probes": f"probe_id bigint, a {_TERM}, b string, c {_TERM}, requested_at timestamp",
    "graph_catalog": "graph string, title string, is_target boolean",
    "customer": "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string",
    "nation": "n_nationkey int, n_name string, n_regionkey int",
    "region": "r_regionkey int, r_name string",
    "orders": ("o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, "
               "o_orderdate timestamp_ntz, o_orderpriority string"),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of ``data_dir``, stored as ``<name>.parquet`` (a file or a folder of files)."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))
