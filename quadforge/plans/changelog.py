"""Jobs over the transaction change log and its outcomes.

``changes`` holds one row per statement of a call (rows of one call share a
``seq`` on a global clock); ``outcomes`` records how transactions ended.  The
log is dirty: rows arrive late and twice, and some transactions never end.
Replays aggregate per quad instead of looping over the log, so their cost
grows with the data and not with the number of transactions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.terms import canonical
from ..operators import history, updates
from ..operators.store import canonical_quads
from ..sinks.text import quad_block, statement_line
from ..sources.tables import read_table
from .base import new_output_dir, raw_quads, write_and_read, write_table

CHANGE_KEY = ["txn", "seq", "op", "g", "s", "p", "o"]


def _changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "changes")


def _outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "outcomes")


def dedupe_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change-log rows written twice collapse into one, keeping the earliest arrival."""
    return _changes(spark, data_dir).groupBy(*CHANGE_KEY).agg(F.min("logged_at").alias("logged_at"))


def transaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transaction's fate, its distinct adds, removes and clears, and its clock span."""
    ch = _changes(spark, data_dir).select(*CHANGE_KEY).distinct()
    sizes = ch.groupBy("txn").agg(
        F.count_if(F.col("op") == "add").alias("adds"),
        F.count_if(F.col("op") == "remove").alias("removes"),
        F.count_if(F.col("op").isin("clear", "clear_all")).alias("clears"),
        F.min("seq").alias("first_seq"),
    )
    oc = _outcomes(spark, data_dir)
    fate = oc.groupBy("txn").agg(
        F.min(F.when(F.col("outcome") == "commit", F.col("end_seq"))).alias("commit_end"),
        F.min(F.when(F.col("outcome") == "rollback", F.col("end_seq"))).alias("rollback_end"),
        F.max(F.col("outcome") == "commit").alias("has_commit"),
        F.max(F.col("outcome") == "rollback").alias("has_rollback"),
    )
    j = sizes.join(fate, on="txn", how="full")
    state = (F.when(F.coalesce(F.col("has_commit"), F.lit(False)), F.lit("committed"))
             .when(F.coalesce(F.col("has_rollback"), F.lit(False)), F.lit("rolled_back"))
             .otherwise(F.lit("open")))
    end = F.when(state == "committed", F.col("commit_end")).when(state == "rolled_back", F.col("rollback_end"))
    return j.select(
        "txn", state.alias("state"),
        F.coalesce("adds", F.lit(0)).alias("adds"),
        F.coalesce("removes", F.lit(0)).alias("removes"),
        F.coalesce("clears", F.lit(0)).alias("clears"),
        "first_seq", end.alias("end_seq"),
    )


def open_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions with change rows and no outcome, with their size and span."""
    ch = _changes(spark, data_dir)
    per_txn = ch.groupBy("txn").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("seq").alias("calls"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.max("logged_at").alias("last_logged"),
    )
    ended = _outcomes(spark, data_dir).select("txn").distinct()
    return per_txn.join(ended, on="txn", how="left_anti")


def _base(spark: SparkSession, data_dir: str) -> DataFrame:
    return canonical_quads(raw_quads(spark, data_dir))


def replay_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per quad: whether it is in the base store and whether it is present after the replay."""
    events = updates.committed_events(_changes(spark, data_dir), _outcomes(spark, data_dir))
    return updates.replay_state(_base(spark, data_dir), events)


def blank_graph_clears(changes: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Committed clears of a blank-node graph: they cannot be applied and are quarantined."""
    ends = updates.committed_ends(outcomes)
    bad = changes.where((F.col("op") == "clear") & F.col("g").startswith("_:"))
    return bad.join(ends, on="txn", how="left_semi").withColumn("reason", F.lit("blank_node_graph_clear"))


def replay_committed_changes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply committed transactions in commit order and write the new store.

    The base table is only read.  Clears of blank-node graphs are written to a
    quarantine table beside the new store.  Returns the written store.
    """
    base = out_dir or new_output_dir(spark, "replay_committed_changes")
    write_table(blank_graph_clears(_changes(spark, data_dir), _outcomes(spark, data_dir)), spark,
                "replay_committed_changes", "quarantine", base)
    store = replay_state(spark, data_dir).where("present").select(*updates.QUAD)
    return write_and_read(store, spark, "replay_committed_changes", "store", base)


def preview_open_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store as it would be if every open transaction were applied in seq order."""
    events = updates.open_transaction_events(_changes(spark, data_dir), _outcomes(spark, data_dir))
    return updates.apply_changes(_base(spark, data_dir), events)


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quads the committed replay adds to or removes from the store."""
    st = replay_state(spark, data_dir).where(F.col("in_base") != F.col("present"))
    return st.select(*updates.QUAD, F.when(F.col("present"), F.lit("added")).otherwise(F.lit("removed")).alias("change"))


def write_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quads written by two or more committed transactions, and which transaction wins."""
    ev = updates.committed_events(_changes(spark, data_dir), _outcomes(spark, data_dir))
    ev = ev.where(F.col("op").isin("add", "remove"))
    per_txn = ev.groupBy(*updates.QUAD, "txn").agg(
        F.max("end").alias("end"),
        F.max_by("op", F.struct("seq", updates.op_rank(F.col("op")))).alias("last_op"),
    )
    per_quad = per_txn.groupBy(*updates.QUAD).agg(
        F.count(F.lit(1)).alias("writers"),
        F.max_by("txn", F.struct("end", "txn")).alias("winner"),
        F.max_by("last_op", F.struct("end", "txn")).alias("winner_op"),
    )
    return per_quad.where(F.col("writers") >= 2).select(
        *updates.QUAD, "writers", "winner", (F.col("winner_op") == "add").alias("present"))


def statement_lifetimes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """When each statement entered and left the store; writes the table and returns it."""
    events = updates.committed_events(_changes(spark, data_dir), _outcomes(spark, data_dir))
    stays = history.lifetimes(_base(spark, data_dir), events)
    return write_and_read(stays, spark, "statement_lifetimes", "lifetimes", out_dir)


def graph_size_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of statements in each graph of the base, and after every commit that changed it."""
    sizes = history.graph_sizes(statement_lifetimes(spark, data_dir))
    ended = _outcomes(spark, data_dir).where("outcome = 'commit'").groupBy("end_seq").agg(F.min("ended_at").alias("committed_at"))
    return sizes.join(ended, "end_seq", "left").select("end_seq", "committed_at", "g", "statements")


# -- update requests ---------------------------------------------------------

def committed_commands(changes: DataFrame, outcomes: DataFrame) -> DataFrame:
    """One row per command of a committed transaction: (txn, end, seq, rank, op, g, blocks).

    ``blocks`` holds the call's distinct statement blocks sorted by text, or the
    text of a clear.  Rows that lack a term give no block, so a call can be left
    without any; it has no text then.  Transactions with a blank node in a remove or a clear of
    a blank-node graph are left out (see :func:`unwritable_transactions`).
    """
    ends = updates.committed_ends(outcomes)
    ch = changes.join(ends, on="txn", how="inner")
    ch = ch.join(unwritable_transactions(changes, outcomes).select("txn"), on="txn", how="left_anti")
    quads = ch.where(F.col("op").isin("add", "remove")).select(
        "txn", "end", "seq", "op", "g", canonical("s").alias("s"), "p", canonical("o").alias("o"))
    blocks = quads.select("txn", "end", "seq", "op",
                          quad_block(F.col("g"), statement_line(F.col("s"), F.col("p"), F.col("o"))).alias("block"))
    blocks = blocks.distinct()
    data_cmds = blocks.groupBy("txn", "end", "seq", "op").agg(F.array_sort(F.collect_list("block")).alias("blocks"))
    clears = ch.where(F.col("op").isin("clear", "clear_all")).select("txn", "end", "seq", "op", "g").distinct()
    clear_text = (F.when(F.col("op") == "clear_all", F.lit("CLEAR ALL"))
                  .when(F.col("g").isNull(), F.lit("CLEAR DEFAULT"))
                  .otherwise(F.concat(F.lit("CLEAR GRAPH <"), F.col("g"), F.lit(">"))))
    clear_cmds = clears.select("txn", "end", "seq", "op", F.array(clear_text).alias("blocks"))
    return data_cmds.unionByName(clear_cmds).withColumn("rank", updates.op_rank(F.col("op")))


def unwritable_transactions(changes: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Committed transactions that cannot be written as update requests, with the reason."""
    ends = updates.committed_ends(outcomes)
    bnode_remove = (F.col("op") == "remove") & ((F.col("s.kind") == "bnode") | (F.col("o.kind") == "bnode"))
    blank_clear = (F.col("op") == "clear") & F.coalesce(F.col("g").startswith("_:"), F.lit(False))
    bad = changes.where(bnode_remove | blank_clear).select(
        "txn", F.when(bnode_remove, F.lit("blank_node_in_remove")).otherwise(F.lit("blank_node_graph_clear")).alias("reason"))
    return bad.join(ends, on="txn", how="left_semi").groupBy("txn").agg(F.min("reason").alias("reason"))


def command_text(op, body) -> F.Column:
    """The text of one command from its op and its joined blocks (or the clear text)."""
    return (F.when(op == "add", F.concat(F.lit("INSERT DATA \n{ \n"), body, F.lit("}")))
            .when(op == "remove", F.concat(F.lit("DELETE DATA \n{ \n"), body, F.lit("}")))
            .otherwise(body))


def update_scripts(changes: DataFrame, outcomes: DataFrame) -> DataFrame:
    """One ordered update request text per writable committed transaction: ``txn, end_seq, script``."""
    cmds = committed_commands(changes, outcomes)
    cmds = cmds.select("txn", "end", "seq", "rank",
                       F.when(F.size("blocks") > 0, F.concat(command_text(F.col("op"), F.array_join("blocks", "")), F.lit("; "))).alias("cmd"))
    return cmds.groupBy("txn").agg(
        F.min("end").alias("end_seq"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("seq", "rank", "cmd"))),
                                 lambda x: x["cmd"]), "").alias("script"),
    )


def write_update_scripts(changes: DataFrame, outcomes: DataFrame, path: str) -> DataFrame:
    """Write update requests as text ordered by commit position, and the unwritable transactions.

    ``<path>/scripts`` holds the table, ``<path>/text`` the requests in
    commit order and ``<path>/quarantine`` the transactions that cannot be
    written.  Returns the written scripts table.
    """
    spark = changes.sparkSession
    write_table(unwritable_transactions(changes, outcomes), spark, "update_scripts", "quarantine", path)
    scripts = write_and_read(update_scripts(changes, outcomes), spark, "update_scripts", "scripts", path)
    scripts.orderBy("end_seq", "txn").select(F.col("script").alias("value")).write.text(f"{path}/text")
    return scripts


def export_update_scripts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One ordered update request per committed transaction, written in commit order.

    Transactions that cannot be written go to a quarantine table.  Returns the
    written scripts.
    """
    base = out_dir or new_output_dir(spark, "export_update_scripts")
    return write_update_scripts(_changes(spark, data_dir), _outcomes(spark, data_dir), base)


def split_update_scripts(spark: SparkSession, data_dir: str, max_blocks: int = 1000) -> DataFrame:
    """Committed transactions as update requests of at most ``max_blocks`` statement blocks.

    Commands go into requests in seq order; a new request starts when the
    next command would exceed the bound.  A command above the bound is cut,
    in its sorted block order, into pieces of ``max_blocks`` blocks, each alone
    in a request.  Clears count as one block.
    """
    changes, outcomes = _changes(spark, data_dir), _outcomes(spark, data_dir)
    # One call can hold several clears, which only their texts tell apart.
    cmds = committed_commands(changes, outcomes).where(F.size("blocks") > 0).withColumn(
        "clear", F.when(F.col("op").isin("add", "remove"), F.lit("")).otherwise(F.col("blocks")[0]))
    # Cut every command into pieces of at most max_blocks blocks.
    pieces = cmds.select(
        "txn", "seq", "rank", "clear", "op",
        F.posexplode(F.transform(
            F.sequence(F.lit(0), F.floor((F.size("blocks") - 1) / max_blocks).cast("int")),
            lambda i: F.slice("blocks", i * max_blocks + 1, max_blocks))).alias("piece", "part"),
        (F.size("blocks") > max_blocks).alias("alone"),
    ).withColumn("n", F.size("part"))
    # Greedy packing per transaction over the small (seq, rank, clear, piece, n) records only.
    meta = pieces.groupBy("txn").agg(
        F.array_sort(F.collect_list(F.struct("seq", "rank", "clear", "piece", "n", "alone"))).alias("items"))
    start = F.struct(F.lit(-1).alias("req"), F.lit(max_blocks + 1).alias("used"),
                     F.array().cast("array<struct<seq:bigint,rank:int,clear:string,piece:int,req:int>>").alias("out"))

    def step(acc, x):
        new_req = x["alone"] | (acc["used"] + x["n"] > max_blocks) | (acc["req"] < 0)
        req = F.when(new_req, acc["req"] + 1).otherwise(acc["req"])
        used = F.when(x["alone"], F.lit(max_blocks + 1)).when(new_req, x["n"]).otherwise(acc["used"] + x["n"])
        rec = F.struct(*[x[c].alias(c) for c in ("seq", "rank", "clear", "piece")], req.alias("req"))
        return F.struct(req.alias("req"), used.alias("used"), F.array_append(acc["out"], rec).alias("out"))

    assigned = meta.select("txn", F.inline(F.aggregate("items", start, step)["out"]))
    texts = pieces.join(assigned, on=["txn", "seq", "rank", "clear", "piece"]).select(
        "txn", "req", "seq", "rank", "clear", "piece",
        F.concat(command_text(F.col("op"), F.array_join("part", "")), F.lit("; ")).alias("cmd"))
    return texts.groupBy("txn", F.col("req").alias("request")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("seq", "rank", "clear", "piece", "cmd"))),
                                 lambda x: x["cmd"]), "").alias("script"))


# Reference SQL (DuckDB) for the log jobs that SQL states directly.
DEDUPE_CHANGE_LOG_SQL = """
SELECT txn, seq, op, g, s, p, o, min(logged_at) AS logged_at FROM changes GROUP BY txn, seq, op, g, s, p, o
"""

OPEN_TRANSACTIONS_SQL = """
SELECT txn, count(*) AS rows, count(DISTINCT seq) AS calls, min(seq) AS first_seq, max(seq) AS last_seq,
       max(logged_at) AS last_logged
FROM changes WHERE txn NOT IN (SELECT txn FROM outcomes) GROUP BY txn
"""

TRANSACTION_SUMMARY_SQL = """
WITH ch AS (SELECT DISTINCT txn, seq, op, g, s, p, o FROM changes),
sizes AS (SELECT txn, count(*) FILTER (WHERE op = 'add') AS adds, count(*) FILTER (WHERE op = 'remove') AS removes,
                 count(*) FILTER (WHERE op IN ('clear', 'clear_all')) AS clears, min(seq) AS first_seq
          FROM ch GROUP BY txn),
fate AS (SELECT txn, min(end_seq) FILTER (WHERE outcome = 'commit') AS ce,
                min(end_seq) FILTER (WHERE outcome = 'rollback') AS re FROM outcomes GROUP BY txn),
ids AS (SELECT txn FROM sizes UNION SELECT txn FROM fate)
SELECT ids.txn,
       CASE WHEN ce IS NOT NULL THEN 'committed' WHEN re IS NOT NULL THEN 'rolled_back' ELSE 'open' END AS state,
       coalesce(adds, 0) AS adds, coalesce(removes, 0) AS removes, coalesce(clears, 0) AS clears, first_seq,
       CASE WHEN ce IS NOT NULL THEN ce ELSE re END AS end_seq
FROM ids LEFT JOIN sizes USING (txn) LEFT JOIN fate USING (txn)
"""
