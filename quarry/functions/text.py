"""Text cleaning and tokenisation as JVM-side column expressions.

Regular-expression replacement, lower-casing and the array higher-order
functions run inside Spark's executors without a Python round trip, so a
corpus is cleaned in the same stage that reads it.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column
from pyspark.sql import functions as F

# A URL: ASCII letters, "://", then everything up to white space.
URL_PATTERN = r"[A-Za-z]+://\S*"
# Characters kept by news cleaning: ASCII letters and the hash sign.
NOT_LETTER_PATTERN = r"[^A-Za-z#]"
# An HTML tag: from "<" to the next ">".
TAG_PATTERN = r"<[^>]*>"
# Word separators of the review tokenizer: white space and ASCII punctuation
# other than the apostrophe.
WORD_SEPARATORS = r"""[\s!"#$%&()*+,\-./:;<=>?@\[\\\]^_`{|}~]+"""
# Terms of the term-weighting vectorizer: runs of two or more word characters.
TERM_PATTERN = r"[A-Za-z0-9_]{2,}"


def english_stop_words() -> list[str]:
    """Spark's default English stop-word list, one word per line."""
    text = resources.files("quarry.functions").joinpath("english_stopwords.txt").read_text()
    return [w for w in text.splitlines() if w]


def strip_urls(col: Column) -> Column:
    return F.regexp_replace(col, URL_PATTERN, "")


def keep_letters(col: Column) -> Column:
    return F.regexp_replace(col, NOT_LETTER_PATTERN, " ")


def strip_tags(col: Column) -> Column:
    return F.regexp_replace(col, TAG_PATTERN, " ")


def tokenize(col: Column) -> Column:
    """Lower-cased runs of non-white-space; blank text gives no tokens."""
    return F.regexp_extract_all(F.lower(F.coalesce(col, F.lit(""))), F.lit(r"\S+"), 0)


def remove_words(tokens: Column, words: list[str]) -> Column:
    """Drop every token in ``words`` (compared in lower case), keeping order and repeats. The list
    becomes an IN predicate, which Spark turns into a hash-set lookup."""
    if not words:
        return tokens
    return F.filter(tokens, lambda t: ~t.isin([w.lower() for w in words]))


def drop_short_tokens(tokens: Column, min_len: int = 4) -> Column:
    return F.filter(tokens, lambda t: F.length(t) >= min_len)


def join_tokens(tokens: Column) -> Column:
    return F.array_join(tokens, " ")


def clean_news_tokens(text: Column, stop_words: list[str]) -> Column:
    """URLs removed, letters and '#' kept, lower-cased, stop words and
    tokens of three characters or fewer dropped."""
    tokens = tokenize(keep_letters(strip_urls(F.coalesce(text, F.lit("")))))
    return drop_short_tokens(remove_words(tokens, stop_words))


def review_words(text: Column) -> Column:
    """Lower-cased words split on white space and punctuation except the
    apostrophe; empty pieces dropped."""
    pieces = F.split(F.lower(F.coalesce(text, F.lit(""))), WORD_SEPARATORS)
    return F.filter(pieces, lambda t: t != "")


def terms(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(TERM_PATTERN), 0)


def pad_left(ids: Column, length: int) -> Column:
    """Left-pad with zeros to ``length``, or keep the last ``length`` ids.
    Padding comes first so the negative slice always has enough elements."""
    padded = F.concat(F.array_repeat(F.lit(0), F.lit(length)), ids)
    return F.slice(padded, -length, length)
