"""Quality rules judged per host: a rule bites where the host is known to break it.

Every document is measured by text rules.  Failures are added up by host and
each host's failure rate is shrunk towards the corpus by a beta prior fitted
to the hosts themselves, so a host with three pages isn't condemned for one.
A host whose shrunk rate passes the tolerated rate has the rule enforced: its
documents that fail the rule go.  Documents that fail no rule always stay.

All expressions are built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.operators.sizing import broadcast_if_small, materialize

BLANKS = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"

# A host may fail a rule at this rate before the rule is enforced there.
TOLERATED_RATE = 0.05

# Failures that only count on hosts known for them, as SQL over the measures.
HOST_RULES = {
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
}


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur at least twice in the text."""
    windows = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)),
    )

    def covered(keys: Column) -> Column:
        placed = F.array_sort(F.transform(keys, lambda key, i: F.struct(key.alias("key"), i.alias("at"))))
        return let(placed, lambda rows: F.size(F.array_distinct(F.flatten(F.transform(
            F.filter(rows, lambda row, i: F.coalesce(F.get(rows, i - 1)["key"] == row["key"], F.lit(False))
                     | F.coalesce(F.get(rows, i + 1)["key"] == row["key"], F.lit(False))),
            lambda row: F.array(row["at"], row["at"] + 1, row["at"] + 2),
        )))))

    return let(windows, lambda keys: F.when(F.size(F.array_distinct(keys)) == F.size(keys), 0)
               .otherwise(covered(keys)))


def text_measures(text: Column) -> Column:
    """A struct of whole numbers that describe one text; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, BLANKS), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        repeated_words(w).cast("long").alias("n_repeat_words"),
    ))
    by_line = let(lines, lambda x: F.struct(
        F.size(x).cast("long").alias("n_lines"),
        (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    ))
    return let(F.struct(counted.alias("w"), by_line.alias("l")), lambda m: F.struct(
        m["w"]["n_words"].alias("n_words"), m["w"]["word_chars"].alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        m["l"]["n_dup_lines"].alias("n_dup_lines"), m["w"]["n_repeat_words"].alias("n_repeat_words"),
        m["l"]["n_lines"].alias("n_lines"),
    ))


def host_verdicts(measured: DataFrame, host: str, tolerated: float = TOLERATED_RATE) -> DataFrame:
    """One row per host with, for each rule, its shrunk failure rate and whether the rule is enforced.

    The beta prior has the mean and spread of the hosts' own rates (method of
    moments, hosts weighted by their documents).  Documents without a host
    form one host.
    """
    hosts = materialize(measured.groupBy(host).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if(F.col(f"fails_{rule}")).alias(rule) for rule in HOST_RULES],
    ))
    mean = {r: F.sum(r) / F.sum("n") for r in HOST_RULES}
    means = hosts.agg(*[mean[r].alias(r) for r in HOST_RULES]).first()
    spread = hosts.agg(*[
        (F.sum(F.col("n") * F.pow(F.col(r) / F.col("n") - F.lit(means[r] or 0.0), 2)) / F.sum("n")).alias(r)
        for r in HOST_RULES]).first()
    out = hosts
    for rule in HOST_RULES:
        m, v = means[rule] or 0.0, spread[rule] or 0.0
        # Documents' worth of prior belief; hosts that all agree leave it large.
        weight = max(m * (1 - m) / v - 1, 1.0) if v > 0 else 1e6
        rate = (F.col(rule) + m * weight) / (F.col("n") + weight)
        out = out.withColumn(f"rate_{rule}", rate).withColumn(f"enforced_{rule}", rate > tolerated)
    return out.select(host, *[f"{kind}_{rule}" for rule in HOST_RULES for kind in ("rate", "enforced")])


def judged(docs: DataFrame, text: str = "text", host: str = "source",
           keep: list[str] | None = None) -> DataFrame:
    """Each document's measures, ``base_failed`` and ``kept``, beside the columns in ``keep``.

    A text with fewer than 50 words, or with more than half of its words in
    repeated three-word windows, fails outright; null and empty texts have no
    words.  Repeated rows are judged alike and all returned.
    """
    keep = ["doc_id"] if keep is None else keep
    rows = docs.select(*[F.col(c).alias(f"kept_{i}") for i, c in enumerate(keep)],
                       F.col(host).alias("host"), text_measures(F.col(text)).alias("m"))
    rows = rows.select("*", "m.*").drop("m")
    base_failed = F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")
    measured = materialize(rows.withColumn("base_failed", base_failed).withColumns(
        {f"fails_{rule}": F.expr(test) for rule, test in HOST_RULES.items()}))
    verdicts = broadcast_if_small(host_verdicts(measured, "host").withColumnRenamed("host", "judged_host"))
    enforced = F.lit(False)
    for rule in HOST_RULES:
        enforced = enforced | (F.col(f"fails_{rule}") & F.col(f"enforced_{rule}"))
    joined = measured.join(verdicts, F.col("host").eqNullSafe(F.col("judged_host")))
    return joined.select(
        *[F.col(f"kept_{i}").alias(c) for i, c in enumerate(keep)],
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & ~enforced).alias("kept"),
    )
