"""Post text: cleaning as the export does it, tokens, hashtags and mentions.

All patterns are Java regular expressions evaluated by Spark. White space is
Unicode white space plus the information separators U+001C..U+001F, the set a
Python ``\\s`` matches, so cleaning gives the same text as a Python cleaner.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A character that is not white space (Unicode White_Space, U+001C-U+001F).
NON_SPACE = r"[^\s\x1c-\x1f]"
SPACE = r"[\s\x1c-\x1f]"

# A word character for term search: Unicode letter, mark, decimal digit or _.
WORD_RUN = r"[\p{L}\p{M}\p{Nd}_]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_rt(c) -> Column:
    """Delete every capital R followed by one or more capital T, anywhere."""
    return F.regexp_replace(_col(c), "RT+", "")


def strip_mentions(c) -> Column:
    """Delete every @ together with the non-space run after it."""
    return F.regexp_replace(_col(c), "(?U)@" + NON_SPACE + "+", "")


def strip_urls(c) -> Column:
    """Delete every lower-case ``http`` with the non-space run after it."""
    return F.regexp_replace(_col(c), "(?U)http" + NON_SPACE + "+", "")


def flatten_newlines(c) -> Column:
    """Each line feed becomes a space; carriage returns stay."""
    return F.translate(_col(c), "\n", " ")


def clean_text(c) -> Column:
    """The export's cleaning: RT runs, mentions, links, then line feeds, in that order.

    No trimming or space collapsing; NULL stays NULL.
    """
    return flatten_newlines(strip_urls(strip_mentions(strip_rt(c))))


def text_length(c) -> Column:
    """Length in code points."""
    return F.length(_col(c)).cast("int")


def word_tokens(c) -> Column:
    """Maximal runs of letters, marks, digits and _, lower-cased; accents kept."""
    return F.transform(F.regexp_extract_all(_col(c), F.lit(WORD_RUN), 0), lambda t: F.lower(t))


def has_token(tokens: Column, term: Column) -> Column:
    """Whether the token array holds ``term`` (false, not NULL, when term is NULL)."""
    return F.coalesce(F.array_contains(tokens, term), F.lit(False))


def hashtags(c) -> Column:
    """Distinct hashtags of a text: ``#`` then a word run, lower-cased."""
    found = F.regexp_extract_all(_col(c), F.lit("#(" + WORD_RUN + ")"), 1)
    return F.array_distinct(F.transform(found, lambda t: F.lower(t)))


def mention_handles(c) -> Column:
    """Distinct mentioned handles, lower-cased.

    A mention is ``@`` and a maximal run of ASCII letters, digits and _, where
    the ``@`` does not follow a letter, digit or _ (e-mail addresses are not
    mentions).
    """
    found = F.regexp_extract_all(
        _col(c), F.lit(r"(?<![\p{L}\p{Nd}_])@([A-Za-z0-9_]+)"), 1)
    return F.array_distinct(F.transform(found, lambda t: F.lower(t)))


def strip_spaces(c) -> Column:
    """Delete every U+0020 space, inner ones too."""
    return F.replace(_col(c), F.lit(" "), F.lit(""))


def search_term(c) -> Column:
    """The search term for a product-line label: spaces removed, lower-cased."""
    return F.lower(strip_spaces(c))


def build_search_query(brand: str, term) -> Column:
    """``'<brand>' OR '<term>'`` as sent to the post search."""
    return F.format_string("'%s' OR '%s'", F.lit(brand), _col(term))


def html_anchor_text(c) -> Column:
    """Text between the first ``>`` and the next ``<``; NULL when absent."""
    found = F.regexp_extract(_col(c), r"^[^>]*>([^<]*)<", 1)
    return F.when(_col(c).rlike(r"^[^>]*>[^<]*<"), found)
