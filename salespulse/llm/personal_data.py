"""Find personal data in texts, and the words that give its owners away.

E-mail addresses, IP addresses, card and phone numbers are found by pattern. Which other words
reveal them is measured on the corpus: a term is disclosing when it stands next to one protected
value in several different contexts, most of the term's occurrences are next to the value, and
seeing the term makes the value many bits likelier than it is at random. Values are generalised to
their kind; disclosing terms are removed.

Everything is built from DataFrame functions. Counts are sums that Spark combines before it
shuffles, so a value or word in a third of all documents is no burden. Texts only move if the
table of documents with disclosing terms is too large to broadcast.

Null and empty texts hold nothing. Repeated rows each get the same result. Copies of a text count
as one context. An empty table gives an empty result. Other columns are ignored or carried along.
Positions count code points from 0, ends exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut_lineage, join_small

# Kinds in the order in which spans with the same start are listed.
KINDS = ["email", "ip", "card", "phone", "term"]
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
_LETTERS = r"\p{L}\p{N}_"
_SPANS = "array<struct<start: int, kind: int, end: int>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """True if the check digit of a card number is right."""
    def add(total: Column, pair: Column) -> Column:
        doubled = pair["d"] * (pair["i"] % 2 + 1)
        return total + F.when(doubled > 9, doubled - 9).otherwise(doubled)

    each = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.struct(d.cast("int").alias("d"), i.alias("i")))
    return F.aggregate(F.filter(each, lambda p: p["d"].isNotNull()), F.lit(0), add) % 10 == 0


def _valid_card(value: Column) -> Column:
    return F.length(_digits(value)).between(14, 19) & _luhn(_digits(value))


def spans(text: Column, pattern: str | Column, kind: str, valid: Callable[[Column], Column] | None = None) -> Column:
    """Where ``pattern`` matches ``text``, leftmost first and without overlaps, if the match is ``valid``."""
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("hit"))

    def add(seen: Column, pair: Column) -> Column:
        start = seen["at"] + F.length(pair["gap"])
        end = start + F.coalesce(F.length(pair["hit"]), F.lit(0))
        ok = pair["hit"].isNotNull() & (valid(pair["hit"]) if valid else F.lit(True))
        one = F.array(F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"))).cast(_SPANS)
        return F.struct(end.alias("at"), F.when(ok, F.concat(seen["found"], one)).otherwise(seen["found"]).alias("found"))

    none = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("found"))
    return F.aggregate(pairs, none, add, lambda seen: seen["found"])


def base_spans(text: Column) -> Column:
    """Spans of all values found by pattern, by start and kind. Costly patterns only run where they can match."""
    none = F.array().cast(_SPANS)
    where = lambda test, found: F.when(test, found).otherwise(none)
    return F.array_sort(F.concat(
        where(text.contains("@"), spans(text, EMAIL, "email")),
        where(text.rlike(IP), spans(text, IP, "ip", lambda v: v.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"))),
        where(text.rlike(r"[0-9](?:[\x20-]?[0-9]){13}"), spans(text, CARD, "card", _valid_card)),
        where(text.contains("+"), spans(text, PHONE, "phone", lambda v: F.length(_digits(v)).between(10, 15)))))


def _terms(text: Column) -> Column:
    return F.filter(F.split(text, f"[^{_LETTERS}]+"), lambda w: F.length(w) > 2)


def disclosing_terms(docs: DataFrame, nearby: int = 60, min_contexts: int = 3, min_share: float = 0.8,
                     min_bits: float = 6.0) -> DataFrame:
    """Each occurrence of a disclosing term as ``row_key`` (a hash of the document) and ``term``.

    A term counts as next to a value within ``nearby`` characters. It discloses the value if it does
    so in ``min_contexts`` different contexts, in ``min_share`` of its occurrences, and with a
    pointwise mutual information of ``min_bits`` or more.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    value = lambda s: F.struct(s["start"], s["end"], F.substring("text", s["start"] + 1, s["end"] - s["start"]).alias("value"))
    found = (texts.select("text", base_spans(F.col("text")).alias("spans"))
             .select("text", F.transform("spans", value).alias("all"))
             .select("text", "all", F.posexplode("all").alias("i", "s")))
    start, end = F.col("s.start"), F.col("s.end")

    def after(place: Column) -> Column:
        # Words that the edge of the context cuts in two are left out.
        part = F.substring("text", place + 1, F.lit(nearby + 1))
        cut = F.regexp_replace(F.substring(part, F.lit(1), F.lit(nearby)), f"[{_LETTERS}]+$", "")
        return F.when(F.length(part) > nearby, cut).otherwise(part)

    left = F.substring("text", F.greatest(start - nearby, F.lit(0)) + 1, F.least(start, F.lit(nearby)))
    left = F.when(start > nearby, F.regexp_replace(left, f"^[{_LETTERS}]+", "")).otherwise(left)
    # Where the same value stands shortly before, words next to both count once. No more than ``nearby`` values fit between.
    before = F.filter(F.slice("all", F.greatest(F.col("i") - nearby, F.lit(0)) + 1, F.least("i", F.lit(nearby))),
                      lambda p: (p["value"] == F.col("s.value")) & (p["end"] <= start))
    found = (found.withColumn("last_end", F.array_max(F.transform(before, lambda p: p["end"])))
             .select("text", "s", left.alias("left"), after(end).alias("right"),
                     F.when(F.col("last_end") + 2 * nearby > start, F.col("last_end") + F.length(after(F.col("last_end")))).alias("counted")))
    counted = F.col("counted")
    new_left = F.when(counted > start - nearby, F.substring("text", counted + 1, F.greatest(start - counted, F.lit(0)))).otherwise(F.col("left"))
    new_right = F.when(counted > end, F.substring("right", counted - end + 1, F.lit(nearby))).otherwise(F.col("right"))
    near = (found.select("s.value", F.concat_ws(" ", "left", "right").alias("context"), F.concat_ws(" ", new_left, new_right).alias("new"))
            .groupBy("value", "context", "new").count()
            .groupBy("value", "context").agg(F.sum("count").alias("count"), F.collect_list(
                F.struct(_terms(F.col("new")).alias("terms"), "count")).alias("new")))
    near = cut_lineage(near)
    values = near.groupBy("value").agg(F.sum("count").alias("of_value"))
    occurrences = F.aggregate("new", F.lit(0).cast("long"), lambda n, part: n + part["count"] * F.size(
        F.filter(part["terms"], lambda t: t == F.col("term"))))
    pairs = (near.select("value", "new", F.explode(F.array_distinct(_terms(F.col("context")))).alias("term"))
             .groupBy("value", "term").agg(F.sum(occurrences).alias("together"), F.count(F.lit(1)).alias("contexts"))
             .where(F.col("contexts") >= min_contexts))
    pairs = cut_lineage(pairs.join(values, "value"))
    words = texts.select(F.xxhash64("doc_id", "text").alias("row_key"), F.explode(_terms(F.col("text"))).alias("term"))
    seen = cut_lineage(join_small(words, pairs.select("term").distinct(), "term", "left_semi")
                       .groupBy("row_key", "term").count())
    total = near.agg(F.sum("count")).first()[0] or 1
    share = F.col("together") / F.col("of_term")
    strong = (pairs.join(seen.groupBy("term").agg(F.sum("count").alias("of_term")), "term")
              .where((share >= min_share) & (F.log2(share * total / F.col("of_value")) >= min_bits)))
    return join_small(seen, strong.select("term").distinct(), "term", "left_semi").select("row_key", "term")


def find_personal_data(docs: DataFrame, **thresholds: float) -> DataFrame:
    """``docs`` with a last column ``personal_data``: ``base`` and ``terms``, arrays of (start, kind, end).

    ``kind`` is an index into ``KINDS``. ``thresholds`` go to :func:`disclosing_terms`.
    """
    per_row = (disclosing_terms(docs, **thresholds).groupBy("row_key")
               .agg(F.array_join(F.array_sort(F.collect_set("term")), "|").alias("disclosing")))
    per_row = cut_lineage(per_row)
    text = F.coalesce("row.text", F.lit(""))
    keyed = docs.select(F.struct("*").alias("row")).withColumn("row_key", F.xxhash64("row.doc_id", text))
    pattern = F.concat(F.lit(f"(?<![{_LETTERS}])(?:"), "disclosing", F.lit(f")(?![{_LETTERS}])"))
    terms = F.when(F.col("disclosing").isNotNull(), spans(text, pattern, "term")).otherwise(F.array().cast(_SPANS))
    found = join_small(keyed, per_row, "row_key", "left").select("row", base_spans(text).alias("base"), terms.alias("terms"))
    apart = F.filter("terms", lambda t: ~F.exists("base", lambda b: (b["start"] < t["end"]) & (t["start"] < b["end"])))
    return found.select("row", F.struct("base", apart.alias("terms")).alias("personal_data")).select("row.*", "personal_data")


def redact(text: Column, found: Column) -> Column:
    """``text`` with values replaced by their kind in brackets and disclosing terms removed."""
    def add(done: Column, s: Column) -> Column:
        label = F.element_at(F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS[:-1]], F.lit("")), s["kind"] + 1)
        part = F.concat(F.substring(text, done["at"] + 1, s["start"] - done["at"]), label)
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"),
                        F.when(s["start"] >= done["at"], F.concat(done["parts"], F.array(part)))
                        .otherwise(done["parts"]).alias("parts"))

    none = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    return F.aggregate(found, none, add, lambda done: F.concat(
        F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text))))


def remove_personal_data(docs: DataFrame, **thresholds: float) -> DataFrame:
    """The documents with personal data taken out of ``text``; null texts stay null."""
    mark = F.col("personal_data")
    all_found = F.array_sort(F.concat(mark["base"], mark["terms"]))
    source = find_personal_data(docs.select(F.struct("*").alias("whole"), "doc_id", "text"), **thresholds)
    clean = F.when(F.size(all_found) > 0, redact(F.col("text"), all_found)).otherwise(F.col("text"))
    return (source.select("whole", clean.alias("clean"))
            .select(*[F.col("clean").alias(c) if c == "text" else F.col(f"whole.`{c}`") for c in docs.columns]))


def personal_data_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many values of each kind every document holds, and where all its spans lie."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(docs).select("doc_id", "personal_data.*")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    names = F.array(*map(F.lit, KINDS))
    listed = lambda s: F.array_join(F.transform(s, lambda x: F.concat_ws(
        ":", F.element_at(names, x["kind"] + 1), x["start"].cast("string"), x["end"].cast("string"))), ",")
    return found.select("doc_id", *map(count, KINDS[:4]), F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
                        listed(F.array_sort(F.concat("base", "terms"))).alias("spans"))
