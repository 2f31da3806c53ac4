"""Column functions on small rows built here, odd ones included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from salespulse.functions import dates, names, text

# Made-up post texts: each pairs an input with its cleaned form and length.
CLEANING = [
    ("RT @ana: amei https://t.co/x", "  amei ", 7),
    ("OFERTA de SORTE", "OFEA de SOE", 11),
    ("RTTT rt", " rt", 3),
    ("ana@example.com ok", "ana ok", 6),
    ("a\nb\r\nc", "a b\r c", 6),
    ("@ana\u00a0oi", "\u00a0oi", 3),
    ("@RT oi", "@ oi", 4),
    ("htRTtp://x y", " y", 2),
    ("http https httpd HTTP://X", "http   HTTP://X", 15),
    ("bom \U0001F600", "bom \U0001F600", 5),
    ("@a", "", 0),
    ("@a\x1cb", "\x1cb", 2),
    (None, None, None),
]


def test_clean_text_cases(spark):
    df = spark.createDataFrame([(c[0],) for c in CLEANING], "t string")
    out = df.select(text.clean_text("t").alias("c"), text.text_length(text.clean_text("t")).alias("n")).collect()
    assert [(r["c"], r["n"]) for r in out] == [(c[1], c[2]) for c in CLEANING]


def test_tokens_hashtags_mentions(spark):
    # A made-up post text mixing brand spellings, a mention, an e-mail and hashtags.
    rows = [("ORVALHA! #Orvalha orvalhas @orvalha_oficial x@y.com #proteçãoSolar ##dup #dup",)]
    df = spark.createDataFrame(rows, "t string")
    r = df.select(text.word_tokens("t").alias("w"), text.hashtags("t").alias("h"),
                  text.mention_handles("t").alias("m")).first()
    assert r["w"][:3] == ["orvalha", "orvalha", "orvalhas"]
    assert "orvalha_oficial" in r["w"] and "proteçãosolar" in r["w"]
    assert r["h"] == ["orvalha", "proteçãosolar", "dup"]
    assert r["m"] == ["orvalha_oficial"]


def test_anchor_text(spark):
    # Made-up posting-client anchors.
    rows = [('<a href="x">App Web</a>',), ("no anchor",), (None,), (">only<",)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(text.html_anchor_text("s")).collect()]
    assert got == ["App Web", None, None, "only"]


def test_day_month_year(spark):
    rows = [("05/01/2017",), ("5/1/2018",), (" 1/12/2019 ",), ("31/02/2019",), ("2019-01-02",),
            ("29/02/2020",), ("29/02/2019",), ("1/13/2019",), ("",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(dates.parse_day_month_year("s")).collect()]
    assert got == [dt.date(2017, 1, 5), dt.date(2018, 1, 5), dt.date(2019, 12, 1), None, None,
                   dt.date(2020, 2, 29), None, None, None, None]


def test_utc_day_and_hour(spark):
    df = spark.createDataFrame([(dt.datetime(2019, 12, 31, 23, 30, tzinfo=dt.timezone.utc),)], "ts timestamp")
    r = df.select(dates.utc_day("ts").alias("d"), dates.utc_hour_start("ts").alias("h")).first()
    assert r["d"] == dt.date(2019, 12, 31)


@pytest.mark.parametrize("raw,cleansed,squashed", [
    ("\ufeffID_MARCA", "id_marca", "\ufeffid_marca"),
    ("ID_MARCA ", "id_marca", "id_marca"),
    ("Data Venda", "data_venda", "datavenda"),
    ("qtd-venda", "qtd_venda", "qtd-venda"),
])
def test_header_names(spark, raw, cleansed, squashed):
    assert names.cleanse_name(raw) == cleansed and names.squash_name(raw) == squashed
    r = spark.createDataFrame([(raw,)], "s string").select(
        names.cleanse_name_col(F.col("s")), names.squash_name_col(F.col("s"))).first()
    assert tuple(r) == (cleansed, squashed)


def test_colliding_names_raise(spark):
    df = spark.createDataFrame([(1, 2)], "`a b` int, `a_b` int")
    with pytest.raises(ValueError):
        names.cleanse_column_names(df)


def _clean_python(t):
    """The cleaning rules in plain Python: its \\s is Unicode white space plus U+001C..U+001F."""
    import re
    t = re.sub(r"RT+", "", t)
    t = re.sub(r"@\S+", "", t)
    t = re.sub(r"http\S+", "", t)
    return t.replace("\n", " ")


def test_clean_text_matches_python_on_generated_text(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    # Made-up texts built from pieces that exercise every rule and every kind of white space.
    pieces = st.sampled_from(["RT", "RTT", "T", "R", "@", "@ana", "http", "https://x.y/z", "a", "ção",
                              "\U0001F600", " ", "\n", "\r", "\t", "\u00a0", "\u2003", "\u202f", "\u3000",
                              "\x1c", "\x1f", "\x85", "\u200b", "\ufeff", "\u2028", "x@y.com", "#tag"])
    texts = st.lists(pieces, max_size=25).map("".join)
    seen = []

    @settings(max_examples=200, deadline=None)
    @given(texts)
    def collect(t):
        seen.append(t)

    collect()
    df = spark.createDataFrame([(t,) for t in seen], "t string")
    got = [r[0] for r in df.select(text.clean_text("t")).collect()]
    assert got == [_clean_python(t) for t in seen]
    lengths = [r[0] for r in df.select(text.text_length(text.clean_text("t"))).collect()]
    assert lengths == [len(_clean_python(t)) for t in seen]


def _parse_python(s):
    """d/M/yyyy with white space around, one or two digit day and month, a real date; else None."""
    import re
    m = re.fullmatch(r"\s*([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\s*", s)
    if not m:
        return None
    d, mo, y = (int(x) for x in m.groups())
    try:
        return dt.date(y, mo, d)
    except ValueError:
        return None


def test_day_month_year_matches_python_on_generated_text(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    part = st.sampled_from(["0", "00", "1", "01", "5", "12", "13", "28", "29", "30", "31", "32", "123", "x", ""])
    year = st.sampled_from(["2019", "2020", "1900", "2000", "0001", "9999", "19", "20190", "20a9"])
    pad = st.sampled_from(["", " ", "\t", "\u00a0", "\u3000"])
    sep = st.sampled_from(["/", "/", "/", "-", "."])
    texts = st.tuples(pad, part, sep, part, st.just("/"), year, pad).map("".join)
    seen = []

    @settings(max_examples=400, deadline=None)
    @given(texts)
    def collect(t):
        seen.append(t)

    collect()
    got = [r[0] for r in spark.createDataFrame([(t,) for t in seen], "t string")
           .select(dates.parse_day_month_year("t")).collect()]
    assert got == [_parse_python(t) for t in seen]


def _int_python(s):
    """An optionally signed decimal integer within 32 bits, white space around allowed; else None."""
    import re
    m = re.fullmatch(r"\s*([+-]?[0-9]+)\s*", s)
    if not m:
        return None
    v = int(m.group(1))
    return v if -2 ** 31 <= v <= 2 ** 31 - 1 else None


def test_integer_fields_match_python_on_generated_text(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    from salespulse.operators.cleanse import integer_value

    body = st.sampled_from(["0", "7", "007", "00000000001", "2147483647", "2147483648", "-2147483648",
                            "-2147483649", "99999999999999999999", "1.5", "2,0", "x3", "6a", "1e3", "", "+", "-"])
    sign = st.sampled_from(["", "", "+", "-", "--"])
    pad = st.sampled_from(["", " ", "\t", " ", "\x1c"])
    texts = st.tuples(pad, sign, body, pad).map("".join)
    seen = []

    @settings(max_examples=300, deadline=None)
    @given(texts)
    def collect(t):
        seen.append(t)

    collect()
    got = [r[0] for r in spark.createDataFrame([(t,) for t in seen], "t string")
           .select(integer_value(F.col("t"))).collect()]
    assert got == [_int_python(t) for t in seen]
