"""Filter documents by quality rules whose cutoffs are proven to spare good documents.

Each rule rejects documents whose measure is above a cutoff. For every rule and stratum (a column of
the documents, by default the language), the strictest cutoff is taken that rejects few good documents:
all rules together at most a share ``risk`` of a stratum's, with confidence 1 - ``error``. Each rule gets
an equal part of ``risk``. That is tested on labelled documents with the exact binomial distribution, and
``error`` is divided by the number of tests, so all cutoffs hold at once. A stratum with too few labels to prove a cutoff goes without that rule.

Everything is built from DataFrame functions. Documents are read once and only their measures are
shuffled. Null and empty texts measure 0 and fail the base rule. Repeated rows each get the same
result; of repeated labels the worst counts. Null strata are one stratum. An empty table gives no
rows, and without labels only the base rule applies. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut_lineage, join_small

# Measures by which documents are rejected, and the cutoffs that are tried.
RULES = {
    "symbol_share": [0.05, 0.1, 0.2, 0.3, 0.5, 0.7, 1.0],
    "dup_line_share": [0.05, 0.1, 0.2, 0.3, 0.5, 0.7],
    "repeat_share": [0.1, 0.15, 0.2, 0.25, 0.3, 0.4],
    "word_length": [6.0, 7.0, 8.0, 10.0, 12.0, 15.0],
}
_SPACE = " \t\n\u000b\f\r"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it occurs."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur more than once."""
    def covered(windows: Column) -> Column:
        # Equal windows are neighbours once sorted.
        code = lambda i: F.get(windows, i)["code"]
        repeated = F.filter(F.transform(windows, lambda w, i: F.when(
            F.coalesce(w["code"] == code(i - 1), F.lit(False)) | F.coalesce(w["code"] == code(i + 1), F.lit(False)),
            w["at"])), lambda at: at.isNotNull())
        add = lambda seen, at: F.struct((at + 3).alias("end"), (seen["n"] + at + 3 - F.greatest(at, seen["end"])).alias("n"))
        none = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n"))
        return F.aggregate(F.sort_array(repeated), none, add, lambda seen: seen["n"])

    windows = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.struct(
        F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("code"), i.cast("long").alias("at")))
    return F.when(F.size(words) >= 4, _let(F.sort_array(windows), covered)).otherwise(F.lit(0).cast("long"))


def text_measures(docs: DataFrame, stratum: str) -> DataFrame:
    """``doc_id``, ``stratum`` and the counts that the rules are made of."""
    text = F.coalesce("text", F.lit(""))
    without = lambda column, characters: F.translate(column, characters, "")
    lines = F.filter(F.split(text, "\n"), lambda line: without(line, _SPACE) != "")
    words = F.filter(F.split(text, "[ \t-\r]+"), lambda w: w != "")
    counted = docs.select(
        "doc_id", F.col(stratum).cast("string").alias("stratum"),
        _let(words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"), _repeated_words(w).alias("n_repeat_words"))).alias("w"),
        F.length(without(text, _SPACE)).cast("long").alias("word_chars"),
        (F.length(text) - F.length(without(text, "#*$%&|<>"))).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.struct(F.size(x).cast("long").alias("n_lines"),
                                       (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))).alias("l"))
    return counted.select("doc_id", "stratum", "w.*", "word_chars", "n_symbols", "l.*")


def measure(rule: str) -> Column:
    """The value that a rule compares with its cutoff."""
    part, whole = {"symbol_share": ("n_symbols", "n_words"), "dup_line_share": ("n_dup_lines", "n_lines"),
                   "repeat_share": ("n_repeat_words", "n_words"), "word_length": ("word_chars", "n_words")}[rule]
    return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))


def at_most_probability(k: Column, n: Column, p: float) -> Column:
    """Natural logarithm of the exact probability of ``k`` or fewer hits in ``n`` draws of chance ``p``."""
    def add(seen: Column, i: Column) -> Column:
        term = seen["term"] + F.log((n - i + 1) / i) + F.log(F.lit(p / (1 - p)))
        top = F.greatest(term, seen["total"])
        return F.struct(term.alias("term"), (top + F.log(F.exp(term - top) + F.exp(seen["total"] - top))).alias("total"))

    none = n * F.log(F.lit(1 - p))
    steps = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<bigint>"))
    return F.aggregate(steps, F.struct(none.alias("term"), none.alias("total")), add, lambda seen: seen["total"])


def proven_cutoffs(measured: DataFrame, risk: float = 0.01, error: float = 0.05) -> DataFrame:
    """``stratum``, ``rule`` and the strictest proven ``cutoff``, from ``measured`` good documents."""
    tries = F.explode(F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(c).alias("cutoff"), (measure(rule) > c).alias("hit"))
                                for rule, cutoffs in RULES.items() for c in cutoffs]))
    counts = (measured.select("stratum", tries.alias("t")).groupBy("stratum", "t.rule", "t.cutoff")
              .agg(F.count(F.lit(1)).alias("n"), F.count_if("t.hit").alias("k")))
    counts, risk = cut_lineage(counts), risk / len(RULES)
    bound = F.log(F.lit(error) / max(1, counts.count()))
    # Beyond the expected number of hits no bound can hold, and the sum needn't be run.
    proven = F.when(F.col("k") < F.col("n") * risk, at_most_probability(F.col("k"), F.col("n"), risk) <= bound).otherwise(F.lit(False))
    return counts.where(proven).groupBy("stratum", "rule").agg(F.min("cutoff").alias("cutoff"))


def judge_quality(docs: DataFrame, labels: DataFrame, stratum: str = "lang", **levels: float) -> DataFrame:
    """Measures of each document, ``base_failed``, ``kept`` and ``failed_rules``.

    ``docs`` has ``doc_id``, ``text`` and the column ``stratum``; ``labels`` has ``doc_id`` and
    ``quality`` (1 for good). ``levels`` are the ``risk`` and ``error`` of :func:`proven_cutoffs`.
    """
    few_or_repeated = (F.col("n_words") < 50) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 50)
    measured = cut_lineage(text_measures(docs, stratum)).withColumn("base_failed", few_or_repeated)
    good = labels.groupBy("doc_id").agg(F.min("quality").alias("quality")).where("quality = 1").select("doc_id")
    cutoffs = proven_cutoffs(measured.where("not base_failed").join(good, "doc_id"), **levels)
    by_stratum = cut_lineage(cutoffs.groupBy(F.struct("stratum").alias("key")).agg(
        F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs")))
    failed = F.filter(F.array(*[F.when(measure(rule) > F.col("cutoffs")[rule], F.lit(rule)) for rule in RULES]),
                      lambda rule: rule.isNotNull())
    return (join_small(measured.withColumn("key", F.struct("stratum")), by_stratum, "key", "left")
            .withColumn("failed_rules", failed).withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
            .drop("key", "cutoffs"))


def document_quality_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality measures of every document and whether it is kept."""
    judged = judge_quality(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
                         F.array_join("failed_rules", ",").alias("failed_rules"))
