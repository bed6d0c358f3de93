"""Jobs over raw replies of query endpoints.

Every job decodes the ``responses`` table with
:func:`quadforge.sources.results_xml.decode_responses`: one ``from_xml`` per
reply on the executors, then explodes, lookups and aggregations in Spark.
Ingest jobs write the decoded rows and a quarantine of rejected replies to a
new output folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.terms import canonical
from ..operators.entities import has_text
from ..operators.mapping import typed_value
from ..operators.store import canonical_quads
from ..operators.updates import QUAD
from ..sinks import results as sink
from ..sources import results_xml as rx
from ..sources.tables import read_table
from ..session import checkpoint
from . import changelog
from .base import new_output_dir, raw_quads, write_and_read, write_table


def decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reply parsed once and checkpointed to the shared folder.

    Later filters (accepted, SELECT only, a given head) then read parsed rows
    instead of being pushed below the parse and running it a second time.
    """
    return checkpoint(rx.decode_responses(read_table(spark, data_dir, "responses")), spark)


def ingest_select_responses(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decode accepted SELECT replies into one row per result and head variable.

    Writes the bindings table and a quarantine of rejected SELECT replies;
    returns the bindings table.
    """
    base = out_dir or new_output_dir(spark, "ingest_select_responses")
    dec = decoded(spark, data_dir)
    write_table(rx.rejected(dec.where(F.col("form") == "select")), spark, "ingest_select_responses",
                "quarantine", base)
    return write_and_read(rx.bindings_long(dec), spark, "ingest_select_responses", "bindings", base)


def ingest_ask_responses(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every accepted ASK reply with its boolean answer; ASK replies without one are quarantined."""
    base = out_dir or new_output_dir(spark, "ingest_ask_responses")
    dec = decoded(spark, data_dir)
    write_table(rx.rejected(dec.where(F.col("form") == "ask")), spark, "ingest_ask_responses", "quarantine", base)
    return write_and_read(rx.ask_answers(dec), spark, "ingest_ask_responses", "answers", base)


def result_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered head variables of every accepted SELECT reply."""
    return rx.result_variables(decoded(spark, data_dir))


def parse_result_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per result with a map from bound variable to value, and its position."""
    return rx.result_maps(decoded(spark, data_dir))


def read_abc_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replies whose head is exactly a, b, c as a wide table of term columns."""
    return rx.wide_results(decoded(spark, data_dir), ["a", "b", "c"])


def typed_abc_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """The c column of a, b, c replies cast to native types, keeping its text."""
    w = rx.wide_results(decoded(spark, data_dir), ["a", "b", "c"])
    c = F.col("c")
    return w.select(
        "resp_id", "pos",
        c["lex"].alias("c_text"),
        typed_value("c", "long").alias("c_long"),
        typed_value("c", "double").alias("c_double"),
        typed_value("c", "decimal(38,10)").alias("c_decimal"),
        typed_value("c", "timestamp").alias("c_ts"),
        typed_value("c", "boolean").alias("c_bool"),
    )


def rejected_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reply that cannot be decoded, with the first reason that applies."""
    return rx.rejected(decoded(spark, data_dir))


def response_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per endpoint: replies by outcome, results delivered, and the time span."""
    d = decoded(spark, data_dir)
    ok = F.col("reason").isNull()
    return d.groupBy("endpoint").agg(
        F.count(F.lit(1)).alias("replies"),
        F.count_if(ok).alias("accepted"),
        F.count_if(~ok).alias("rejected"),
        F.count_if(F.col("status") != 200).alias("non_200"),
        F.coalesce(F.sum(F.when(ok & (F.col("form") == "select"), F.size("results"))), F.lit(0))
        .cast("bigint").alias("results"),
        F.min("received_at").alias("first_at"),
        F.max("received_at").alias("last_at"),
    )


def response_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per accepted SELECT reply: results, head variables and unbound cells."""
    sel = rx.accepted_selects(decoded(spark, data_dir))
    def unbound_in(r):
        return F.size(F.filter("head", lambda v: rx.lookup(r, v).isNull()))

    return sel.select(
        "resp_id",
        F.size("results").cast("bigint").alias("results"),
        F.size("head").cast("bigint").alias("variables"),
        F.aggregate("results", F.lit(0).cast("bigint"), lambda acc, r: acc + unbound_in(r)).alias("unbound"),
    )


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replies delivered more than once: same endpoint, query and body under different ids."""
    r = read_table(spark, data_dir, "responses").select(
        "resp_id", "endpoint", "query", F.sha2("body", 256).alias("digest"), "received_at")
    g = r.groupBy("endpoint", "query", "digest").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min_by("resp_id", F.struct("received_at", "resp_id")).alias("first_id"),
        F.array_sort(F.collect_list("resp_id")).alias("ids"),
    )
    return g.where(F.col("copies") >= 2).select("first_id", "copies", "ids")


def export_results_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each accepted SELECT reply as SPARQL CSV text (header and every line end in CRLF)."""
    sel = rx.accepted_selects(decoded(spark, data_dir))
    # Look each value up once per cell, then format cells from the looked-up terms.
    value = "try_element_at(filter(res_, bnd_ -> bnd_.name = var_ AND bnd_.value IS NOT NULL), 1).value"
    rows = f"transform(results, res_ -> transform(head, var_ -> {value}))"
    line = f"concat(array_join(transform(row_, term_ -> {sink.csv_cell_sql('term_')}), ','), '\\r\\n')"
    csv = f"concat(array_join(head, ','), '\\r\\n', array_join(transform({rows}, row_ -> {line}), ''))"
    return sel.select("resp_id", F.expr(csv).alias("csv"))


def export_results_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each result of accepted SELECT replies as one SPARQL JSON binding object per line."""
    maps = rx.result_maps(decoded(spark, data_dir))
    obj = F.transform_values("bindings", lambda k, t: sink.json_binding(t))
    return maps.select("resp_id", "pos", F.to_json(obj).alias("line"))


def stale_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Results of a, b, c replies, read as statements, that the store after all committed changes doesn't hold.

    A blank node agrees with any other, as labels hold only within a reply, and texts of white space agree with the
    empty text, as decoding empties them.  Both are written alike on both sides, so this is one anti-join.
    """
    results = rx.wide_results(decoded(spark, data_dir), ["a", "b", "c"])
    results = results.where("a.kind IN ('iri', 'bnode') AND b.kind = 'iri' AND c IS NOT NULL")

    def alike(t: str) -> Column:
        no_text = F.expr(f"{t}.kind = 'bnode' OR {t}.kind = 'literal' AND NOT {has_text(f'{t}.lex')}")
        return canonical(t).withField("lex", F.when(no_text, "").otherwise(F.col(t)["lex"]))

    store = changelog.replay_committed_changes(spark, data_dir)
    held = store.select(alike("s").alias("_s"), F.col("p").alias("_p"), alike("o").alias("_o")).distinct()
    compared = results.withColumns({"_s": alike("a"), "_p": F.col("b.lex"), "_o": alike("c")})
    return compared.join(held, ["_s", "_p", "_o"], "left_anti").drop("_s", "_p", "_o")


def import_graph_responses(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quads from replies of s, p, o, g queries merged into the store; written to a new location."""
    w = rx.wide_results(decoded(spark, data_dir), ["s", "p", "o", "g"])
    s, p, o, g = F.col("s"), F.col("p"), F.col("o"), F.col("g")
    ok = (s["kind"].isin("iri", "bnode") & (p["kind"] == "iri") & o.isNotNull()
          & (g.isNull() | g["kind"].isin("iri", "bnode")))
    graph = F.when(g["kind"] == "bnode", F.concat(F.lit("_:"), g["lex"])).otherwise(g["lex"])
    quads = w.where(ok).select(graph.alias("g"), s.alias("s"), p["lex"].alias("p"), o.alias("o"))
    merged = canonical_quads(raw_quads(spark, data_dir)).unionByName(
        quads.select("g", canonical("s").alias("s"), "p", canonical("o").alias("o"))
    ).select(*QUAD).distinct()
    return write_and_read(merged, spark, "import_graph_responses", "store", out_dir)


def handle_with(spark: SparkSession, data_dir: str, handler_factory: Callable[[], object] | None = None,
                output_schema: str = "pos int, line string") -> DataFrame:
    """Every accepted SELECT reply fed through a row handler of its own (see :func:`sinks.results.handle_replies`).

    By default each result becomes one tab-separated line of its texts, after a line of variable names
    (``pos`` -1).
    """

    class TabbedLines:  # defined here, so that it travels to the Python workers by value
        def start(self, names):
            self.names, self.pos = names, -1

        def handle(self, row):
            header = [(-1, "\t".join(self.names))] if self.pos < 0 else []
            self.pos += 1
            return [*header, (self.pos, "\t".join("" if row[n] is None else row[n]["lex"] or "" for n in self.names))]

        def end(self):
            return [(-1, "\t".join(self.names))] if self.pos < 0 else []

    replies = rx.accepted_selects(decoded(spark, data_dir))
    return sink.handle_replies(replies, handler_factory or TabbedLines, output_schema)


def reply_latency_by_endpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per endpoint: its requests, how many were answered, and how long the first good reply took.

    A reply answers its request if its status is 200 and it did not arrive before the request was sent.
    """
    requests = read_table(spark, data_dir, "requests").select("request_id", "endpoint", "sent_at")
    replies = read_table(spark, data_dir, "responses").where("status = 200").select("resp_id", "received_at")
    links = read_table(spark, data_dir, "reply_links").where("request_id IS NOT NULL")
    arrived = links.join(replies, "resp_id").select("request_id", "received_at")
    took = F.expr("unix_micros(received_at) - unix_micros(sent_at)")
    first = requests.join(arrived, "request_id", "left").groupBy("request_id", "endpoint").agg(
        F.min(F.when(F.col("received_at") >= F.col("sent_at"), took)).alias("took"))
    return latency_profile(first)


def latency_profile(answers: DataFrame) -> DataFrame:
    """Counts, mean, median, 95th percentile and maximum of ``took`` (microseconds, may be null) per ``endpoint``.

    The percentiles are exact.  Equal times are counted first; then the second that holds a percentile is
    found, and only its times (at most a million different ones) are put in order.
    """
    totals = answers.groupBy("endpoint").agg(
        F.count("*").alias("requests"), F.count("took").alias("answered"),
        (F.avg("took") / 1000).alias("mean_ms"), (F.max("took") / 1000).alias("max_ms"))
    times = answers.where("took IS NOT NULL").groupBy("endpoint", "took").agg(F.count("*").alias("n"))
    times = times.withColumn("second", F.expr("took DIV 1000000"))
    ranks = F.explode(F.expr("map('median', (answered + 1) DIV 2, 'p95', (answered * 95 + 99) DIV 100)")).alias("name", "rank")
    up_to = lambda *keys: Window.partitionBy("endpoint", *keys[:-1]).orderBy(keys[-1]).rowsBetween(Window.unboundedPreceding, 0)
    seconds = times.groupBy("endpoint", "second").agg(F.sum("n").alias("all")).withColumn("last", F.sum("all").over(up_to("second")))
    held = seconds.join(totals.select("endpoint", ranks), "endpoint").where("rank > last - all AND rank <= last")
    found = times.join(held, ["endpoint", "second"]).withColumn("place", F.col("last") - F.col("all") + F.sum("n").over(up_to("name", "took")))
    at = lambda name: (F.min(F.when(F.col("name") == name, F.col("took"))) / 1000).alias(f"{name}_ms")
    percentiles = found.where("place >= rank").groupBy("endpoint").agg(at("median"), at("p95"))
    return totals.join(percentiles, "endpoint", "left").select(
        "endpoint", "requests", "answered", "mean_ms", "median_ms", "p95_ms", "max_ms")


REPLY_LATENCY_BY_ENDPOINT_SQL = """
WITH first AS (
  SELECT q.request_id, q.endpoint, min(epoch_us(r.received_at) - epoch_us(q.sent_at)) FILTER (WHERE r.received_at >= q.sent_at) / 1000 AS ms
  FROM requests q LEFT JOIN (SELECT l.request_id, received_at FROM reply_links l JOIN responses USING (resp_id) WHERE status = 200) r
  ON r.request_id = q.request_id GROUP BY ALL)
SELECT endpoint, count(*) AS requests, count(ms) AS answered, avg(ms) AS mean_ms, quantile_disc(ms, 0.5) AS median_ms,
       quantile_disc(ms, 0.95) AS p95_ms, max(ms) AS max_ms
FROM first GROUP BY endpoint
"""

DUPLICATE_DELIVERIES_SQL = """
SELECT arg_min(resp_id, (received_at, resp_id)) AS first_id, count(*) AS copies, list_sort(list(resp_id)) AS ids
FROM responses GROUP BY endpoint, query, body HAVING count(*) >= 2
"""
