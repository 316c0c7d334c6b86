"""License notices in texts, by phrases and by set-similarity join.

Phrases are found where their words stand one after the other. Notices are
found even if some words differ: a text block matches a template if it contains
a given share of the template's distinct words, and also the words that tell its
license from others, one after the other. Template words are ordered by how many
texts have them, rarest first. A matching block must share one of the
first few words with its template (prefix filter), be large enough (length
filter), and leave room for the rest after the shared word (positional filter);
only what passes is compared in full.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.license_notices import NOTICES, Notice
from quarry.llm.texts import load
from quarry.session import ensure_checkpoint_dir

PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
CONTAINMENT = 0.9
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SHORTEST_BLOCK = 16


def words(text: Column) -> Column:
    """The lower-cased words of a text, null read as empty. Only ASCII letters
    matter for phrases and templates, so lower-casing the others does no harm."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), SEPARATORS), lambda w: w != "")


def _places(phrase: str) -> Column:
    """Word positions, from 0, where the phrase starts; looked for only in texts that have its first word."""
    parts = phrase.split()
    found = F.lit(True)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - len(parts) + 1, F.lit(1)))
    def here(i: Column) -> Column:
        whole = found
        for offset, part in enumerate(parts):
            whole = whole & F.coalesce(F.try_element_at("words", i + offset) == part, F.lit(False))
        return whole
    rare = F.arrays_overlap("words", F.array(F.lit(parts[0]))) & F.arrays_overlap("words", F.array(F.lit(parts[-1])))
    return F.when(rare, F.transform(F.filter(starts, here), lambda i: i - 1)).otherwise(F.array().cast("array<int>"))


def licenses(docs: DataFrame, key: str = "doc_id", text: str = "text", phrases: dict[str, str] = PHRASES,
             notices: list[Notice] = NOTICES, containment: float = CONTAINMENT) -> DataFrame:
    """License phrases and notices of every row's whole text.

    One row per input row: the key, ``n_words``, ``n_base`` (places of phrases),
    ``first_word`` and ``last_word`` (their smallest and largest word position,
    else null), ``base_labels``, ``labels`` (with those of the templates) and
    ``score``: the largest share of a template or phrase found. A template is looked
    for in blocks that start every ``stride`` words and are twice as long, where
    ``stride`` is the power of two that holds the template. A null text has
    no words. Rows that repeat a key share their template labels; a null key is
    a key like others. An empty table gives no rows, other columns are not read.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    split_notices = [[w for w in re.split(SEPARATORS, notice.text.lower()) if w] for notice in notices]
    vocabulary = sorted({w for own in split_notices for w in own})
    split = docs.select(F.col(key).alias("_key"), words(F.col(text)).alias("words"))
    counts = {r[0]: r[1] for r in split.select(F.explode(F.array_intersect("words", F.array(*map(F.lit, vocabulary)))).alias("word"))
              .groupBy("word").count().collect()}  # at most the words of the templates
    vocabulary.sort(key=lambda w: (counts.get(w, 0), w))
    index = []
    for notice, own in zip(notices, split_notices):
        stride = max(SHORTEST_BLOCK, 1 << (len(own) - 1).bit_length())
        own = [w for w in vocabulary if w in set(own)]
        need = math.ceil(containment * len(own))
        index += [(own[at], stride, notice.label, notice.telling, at, need, own) for at in range(len(own) - need + 1)]
    rarest = [w for w in vocabulary if w in {entry[0] for entry in index}]
    least = min(entry[5] for entry in index)

    places = {phrase: f"p{i}" for i, phrase in enumerate(phrases)}
    base = (split.withColumns({name: _places(phrase) for phrase, name in places.items()})
            .select("_key", F.size("words").cast("bigint").alias("n_words"), F.concat(*places.values()).alias("places"),
                    F.array_sort(F.array_distinct(F.array_compact(F.array(*(
                        F.when(F.size(name) > 0, F.lit(phrases[phrase])) for phrase, name in places.items()))))).alias("base"),
                    F.when(F.arrays_overlap("words", F.array(*map(F.lit, rarest))), F.col("words")).alias("words")).checkpoint())

    strides = sorted({entry[1] for entry in index})

    def pieces(stride: int) -> Column:
        """The blocks of one size that have a word which templates can be found by."""
        def piece(at: Column) -> Column:
            return F.slice("words", at, 2 * stride)
        starts = F.filter(F.sequence(F.lit(1), F.size("words"), F.lit(stride)), lambda at: F.arrays_overlap(piece(at), F.array(*map(F.lit, rarest))))
        return F.transform(starts, lambda at: F.struct(F.lit(stride).alias("stride"), piece(at).alias("piece")))

    # An intersection keeps the order of its first array, so the words of a block come rarest first.
    blocks = (base.where("words IS NOT NULL").select("_key", F.inline(F.concat(*map(pieces, strides))))
              .select("_key", "stride", F.array_join("piece", " ").alias("piece"), F.array_intersect(F.array(*map(F.lit, vocabulary)), "piece").alias("block"))
              .where(F.size("block") >= least))
    tokens = blocks.select("*", F.posexplode("block").alias("i", "token"))
    templates = docs.sparkSession.createDataFrame(index, "token string, stride int, label string, telling string, j int, need int, template array<string>")
    room = 1 + F.least(F.size("block") - F.col("i") - 1, F.size("template") - F.col("j") - 1)
    common = F.size(F.array_intersect("block", "template"))
    found = (tokens.join(F.broadcast(templates), ["token", "stride"]).where((F.size("block") >= F.col("need")) & (room >= F.col("need")))
             .where(common >= F.col("need")).where(F.regexp_like("piece", F.concat(F.lit(r"\b(?:"), "telling", F.lit(r")\b")))).groupBy("_key")
             .agg(F.collect_set("label").alias("found"), F.max(common / F.size("template")).alias("share")))

    joined = base.drop("words").withColumnRenamed("_key", key).join(found, F.col(key).eqNullSafe(F.col("_key")), "left")
    return joined.select(
        key, "n_words", F.size("places").cast("bigint").alias("n_base"),
        F.array_min("places").cast("bigint").alias("first_word"), F.array_max("places").cast("bigint").alias("last_word"),
        F.array_join("base", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("base", F.coalesce("found", F.array().cast("array<string>")))), ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The license notices of every document."""
    return licenses(load(spark, data_dir, "documents"))
