"""Whole entities of the store: merging those that are the same, documents about them, and classes they lack."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.terms import RDF_TYPE, term
from .components import connected_components
from .skew import copied_if_few
from .updates import QUAD


def has_text(lex: str) -> str:
    """SQL: whether a text has anything but white space."""
    return rf"{lex} RLIKE '(?U)\\S'"


def same_by(spo: DataFrame, p: str) -> DataFrame:
    """``term`` and ``same``: subjects that share a literal of predicate ``p``, and the one that stands for them.

    Subjects linked through others are the same too.  IRIs come before blank nodes, then texts by code point; the
    first of a group stands for it and isn't listed.  Literals without text link nobody.
    """
    node = F.expr("named_struct('rank', IF(s.kind = 'iri', 0, 1), 'lex', s.lex)")
    known = spo.where((F.col("p") == p) & F.expr(f"o.kind = 'literal' AND {has_text('o.lex')}")).select("o", node.alias("a"))
    links = known.join(known.groupBy("o").agg(F.min("a").alias("b")), "o")
    as_term = lambda c: term(F.when(F.col(c)["rank"] == 0, "iri").otherwise("bnode"), F.col(c)["lex"])
    return connected_components(links).where("node <> root").select(as_term("node").alias("term"), as_term("root").alias("same"))


def replace_terms(quads: DataFrame, replaced: DataFrame) -> DataFrame:
    """The distinct quads with every ``term`` of ``replaced`` written as its ``same``, as subject and as object."""
    replaced = copied_if_few(replaced)
    for c in ("s", "o"):
        new = replaced.select(F.col("term").alias(c), F.col("same").alias("_same"))
        quads = quads.join(new, c, "left").withColumn(c, F.coalesce("_same", c)).drop("_same")
    return quads.select(*QUAD).distinct()


def documents(spo: DataFrame, names: list[str]) -> DataFrame:
    """One document per subject: ``s``, ``types``, ``texts`` and ``links``, all lists sorted and without repeats.

    ``texts`` has the subject's literals, and ``links`` the things it leads to, each with its ``label``: the least
    of its texts under the predicates ``names``.  Entries are made distinct before they are gathered, so only
    the finished lists of a large subject are in one place.
    """
    literal = F.col("o.kind") == "literal"
    labels = spo.where(literal & F.col("p").isin(*names) & F.expr(has_text("o.lex"))).groupBy(F.col("s").alias("o")).agg(F.min("o.lex").alias("label"))
    types = spo.where((F.col("p") == RDF_TYPE) & (F.col("o.kind") == "iri")).select("s", F.col("o.lex").alias("type"))
    texts = spo.where(literal).select("s", F.struct("p", "o.lex").alias("text")).distinct()
    links = spo.where(~literal & (F.col("p") != RDF_TYPE)).join(labels, "o", "left").select("s", F.struct("p", "o.kind", "o.lex", "label").alias("link"))
    every = spo.select("s").distinct().unionByName(types, True).unionByName(texts, True).unionByName(links, True)
    listed = lambda c: F.array_sort(F.collect_list(c)).alias(f"{c}s")
    return every.groupBy("s").agg(listed("type"), listed("text"), listed("link"))


def suggest_classes(spo: DataFrame) -> DataFrame:
    """Every subject's ``known`` classes, and a ``guess`` from its other statements alone.

    Subjects with a class show how often it goes with each predicate, whether they are its subject (and what
    kind of object it has) or its object.  A guess is the class for which the subject's own predicates are most
    likely.  The subject's own classes are taken out of the counts that its guess is made from, so guesses for
    subjects with a class are as good as for those without.  Where nothing tells, it is the commonest class.
    """
    classes = spo.where((F.col("p") == RDF_TYPE) & (F.col("o.kind") == "iri")).select("s", F.col("o.lex").alias("class")).distinct()
    other = spo.where(F.col("p") != RDF_TYPE)
    subjects = spo.select("s").distinct()
    signs = other.select("s", F.concat_ws(" ", F.lit("of"), "p", "o.kind", "o.datatype").alias("sign")).unionByName(
        other.where("o.kind <> 'literal'").select(F.col("o").alias("s"), F.concat_ws(" ", F.lit("to"), "p").alias("sign"))).distinct()
    counts = signs.join(classes, "s").groupBy("sign", "class").agg(F.count("*").alias("seen"))
    sizes = classes.groupBy("class").agg(F.count("*").alias("members"))
    own = classes.withColumn("own", F.lit(1))
    # Every sign multiplies the chance by (seen + a) / (members + 1); a sign never seen with the class gives a / (members + 1).
    held = signs.join(counts, "sign").join(own, ["s", "class"], "left").withColumn("own", F.coalesce("own", F.lit(0)))
    likely = held.groupBy("s", "class").agg(F.sum(F.log((F.col("seen") - F.col("own") + 0.01) / 0.01)).alias("fit"), F.max("own").alias("own"))
    likely = likely.join(sizes, "class").join(signs.groupBy("s").agg(F.count("*").alias("signs")), "s")
    chance = F.expr("round(fit + ln(members - own + 0.01) - signs * ln((members - own + 1) / 0.01), 6)")
    best = likely.withColumn("chance", chance).groupBy("s").agg(F.max_by("class", F.struct("chance", "class")).alias("guess"))
    known = classes.groupBy("s").agg(F.array_sort(F.collect_list("class")).alias("known"))
    found = subjects.join(known, "s", "left").join(best, "s", "left").withColumn("known", F.coalesce("known", F.array().cast("array<string>")))
    top = [F.struct((F.lit(r.members) - F.array_contains("known", r["class"]).cast("int")).alias("n"), F.lit(r["class"]).alias("class"))
           for r in sizes.orderBy(F.desc("members"), "class").limit(3).collect()]
    common = F.array_max(F.array(*top))["class"] if top else F.lit(None).cast("string")
    return found.select("s", "known", F.coalesce("guess", common).alias("guess"))

