"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document. The ledger keeps the measurements and one
bit per failed rule, so a policy (a named set of rules) is a bit mask: applying another
policy, or asking what a single rule costs, never reads the texts again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.texts import WORD, table, words

#: Words in one window of the repetition measure.
WINDOW = 5
#: The low 31 bits of a packed window hold its position, the others the head of its hash.
POSITION_BITS = 2**31 - 1


@dataclass(frozen=True)
class Rule:
    """A named rule; ``bit`` is its place in the ledger and is never given to another rule."""

    name: str
    bit: int
    fails: Column | None = None

    @property
    def mask(self) -> int:
        return 1 << self.bit


def rules() -> list[Rule]:
    """All rules, stated on the measurements of ``measure``."""
    n_words = F.col("n_words")
    return [
        Rule("few_words", 0, n_words < 10),
        Rule("repeated_words", 1, 100 * F.col("n_repeat_words") > 20 * n_words),
        Rule("symbols", 2, 100 * F.col("n_symbols") > 25 * n_words),
        Rule("repeated_lines", 3, 100 * F.col("n_dup_lines") > 50 * F.col("n_lines")),
        Rule("word_length", 4, (F.col("word_chars") < 2 * n_words) | (F.col("word_chars") > 20 * n_words)),
        Rule("shouting", 5, 100 * F.col("n_marks") > 50 * n_words),
    ]


#: Versioned policies. A published policy keeps its rules; a change gets a new name.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "v1": ("few_words", "repeated_words", "symbols", "repeated_lines", "word_length", "shouting"),
}


def policy_mask(policy: str) -> int:
    return sum(r.mask for r in rules() if r.name in POLICIES[policy])


def _neighbour(values: Column, x: Column, i: Column, step: int) -> Column:
    """Whether the entry ``step`` places on has the same hash head as ``x``."""
    return F.coalesce(x.bitwiseXOR(F.get(values, i + step)).between(0, POSITION_BITS), F.lit(False))


def _repeated_words(frame: DataFrame) -> DataFrame:
    """Replace the ``words`` array by ``n_repeat_words``.

    Windows are sorted by a hash head that carries their position; only windows whose
    neighbour has the same head are then compared as text, so hash collisions count for
    nothing and the work is a sort of longs.
    """
    w = F.col("words")
    frame = frame.withColumn("hashes", F.transform(w, lambda x: F.xxhash64(x)))
    h = F.col("hashes")
    frame = frame.withColumn("packed", F.sort_array(F.transform(
        F.slice(h, 1, F.greatest(F.size(h) - (WINDOW - 1), F.lit(0))),
        lambda x, i: F.xxhash64(x, *[F.get(h, i + k) for k in range(1, WINDOW)])
        .bitwiseAND(F.lit(~POSITION_BITS)).bitwiseOR(i.cast("long")))))
    p = F.col("packed")
    frame = frame.withColumn("same_head", F.filter(
        p, lambda x, i: _neighbour(p, x, i, -1) | _neighbour(p, x, i, 1)))
    at = lambda x: x.bitwiseAND(F.lit(POSITION_BITS)).cast("int")
    frame = frame.withColumn("windows", F.sort_array(F.transform(F.col("same_head"), lambda x: F.struct(
        F.concat_ws(" ", *[F.get(w, at(x) + k) for k in range(WINDOW)]).alias("text"), at(x).alias("at")))))
    c = F.col("windows")
    same = lambda x, i, step: F.coalesce(x["text"] == F.get(c, i + step)["text"], F.lit(False))
    frame = frame.withColumn("starts", F.sort_array(F.transform(
        F.filter(c, lambda x, i: same(x, i, -1) | same(x, i, 1)), lambda x: x["at"])))
    s = F.col("starts")
    gaps = F.transform(s, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(s, i + 1) - x, F.lit(WINDOW))))
    return (frame.withColumn("n_repeat_words", F.aggregate(gaps, F.lit(0).cast("long"), lambda a, x: a + x))
            .drop("hashes", "packed", "same_head", "windows", "starts"))


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of measurements per row of ``docs``.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (``# * $ % & | < >``),
    ``n_marks`` (``! ?``), ``n_lines`` (lines with a word), ``n_dup_lines`` (those equal to an
    earlier one) and ``n_repeat_words`` (words inside five-word windows that occur twice or
    more). A NULL text measures as an empty one; repeated rows are measured each.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    frame = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    frame = frame.select(
        "doc_id", words(F.col("text")).alias("words"),
        F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD)).alias("lines"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit(r"[!?]")).cast("long").alias("n_marks"))
    frame = _repeated_words(frame)
    return frame.select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"), "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words", F.size("lines").cast("long").alias("n_lines"), "n_marks")


def ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measurements plus ``failed``, a bigint with one bit per failed rule."""
    bits = F.lit(0).cast("long")
    for rule in rules():
        bits = bits.bitwiseOR(F.when(rule.fails, F.lit(rule.mask)).otherwise(F.lit(0)).cast("long"))
    return measure(docs, id_col, text_col).withColumn("failed", bits)


def apply_policy(entries: DataFrame, policy: str = "v1") -> DataFrame:
    """Add ``kept``: no rule of the policy failed."""
    return entries.withColumn("kept", F.col("failed").bitwiseAND(F.lit(policy_mask(policy))) == 0)


def ablations(entries: DataFrame, policy: str = "v1") -> DataFrame:
    """Per rule of a policy: documents that fail it, and those that only this rule rejects.

    The ledger collapses to one row per combination of bits before rules are looked at, so
    the answer takes one aggregation whatever the number of rules.
    """
    mask = policy_mask(policy)
    combos = (entries.groupBy(F.col("failed").bitwiseAND(F.lit(mask)).alias("bits"))
              .agg(F.count("*").alias("n")))
    chosen = [r for r in rules() if r.mask & mask]
    named = F.explode(F.array(*[F.struct(F.lit(r.name).alias("rule"), F.lit(r.mask).cast("long").alias("mask"))
                                for r in chosen])).alias("r")
    hit = F.col("bits").bitwiseAND(F.col("r.mask")) != 0
    return (combos.select("bits", "n", named).groupBy(F.col("r.rule").alias("rule")).agg(
        F.coalesce(F.sum(F.when(hit, F.col("n"))), F.lit(0)).alias("n_failed"),
        F.coalesce(F.sum(F.when(F.col("bits") == F.col("r.mask"), F.col("n"))), F.lit(0)).alias("n_only")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements, failure bits and verdict of every document under the current policy."""
    base = F.col("failed").bitwiseAND(F.lit(policy_mask("base"))) != 0
    return apply_policy(ledger(table(spark, data_dir, "documents"))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base.alias("base_failed"), "kept", "failed", "n_lines", "n_marks")
