"""Finds benchmark passages in training text with a positional inverted index.

Every benchmark text is cut into windows of consecutive words. The corpus is
read once to count how often the benchmark's terms occur, and once more to
store the postings (term, document, position) of each window's rarest terms
only. Offset-adjusted postings are then intersected, rarest term first, so
common words never produce long lists. What survives is compared word by word
with the document itself.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankflow.llm.store import stored

#: Rarest terms of a window that must line up before its words are compared.
ANCHORS = 3


def words(text: str | Column) -> Column:
    """Letters, digits and non-ASCII characters in runs, with A-Z lower-cased; null has none."""
    text = F.col(text) if isinstance(text, str) else text
    ascii_only = F.length(text) == F.octet_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )
    return F.coalesce(F.array_remove(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), ""), F.array())


def item_windows(items: DataFrame, item_id: str = "item_id", text: str = "text", width: int = 10) -> DataFrame:
    """``phrase, length, items``: each distinct window and the ids of the items it comes from.

    An item of fewer words than ``width`` is one window; one without words
    has none. Items without an id count as matches but are not named.
    """
    own = items.select(F.col(item_id).cast("string").alias("item"), words(text).alias("w")).where(F.size("w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - width + 1, F.lit(1)))
    phrase = F.array_join(F.slice("w", F.col("at"), F.lit(width)), " ")
    return (
        own.withColumn("at", F.explode(starts))
        .select("item", phrase.alias("phrase"), F.least(F.size("w"), F.lit(width)).alias("length"))
        .groupBy("phrase", "length")
        .agg(F.collect_set("item").alias("items"))
    )


def _tokens(docs: DataFrame, text: str) -> DataFrame:
    return docs.select("doc", F.posexplode(words(text)).alias("at", "term"))


def _anchors(windows: DataFrame, tokens: DataFrame) -> DataFrame:
    """The rarest terms of every window whose terms all occur in the corpus: ``phrase, rank, term, offset``."""
    terms = stored(windows.select("phrase", F.posexplode(F.split("phrase", " ")).alias("offset", "term")))
    counts = tokens.join(stored(terms.select("term").distinct()), "term").groupBy("term").agg(F.count("*").alias("n"))
    ranked = terms.join(counts, "term", "left").withColumn(
        "rank", F.row_number().over(Window.partitionBy("phrase").orderBy("n", "term", "offset"))
    )
    absent = F.max(F.col("n").isNull()).over(Window.partitionBy("phrase"))
    return ranked.withColumn("absent", absent).where(f"rank <= {ANCHORS} and not absent").drop("absent", "n")


def aligned(windows: DataFrame, tokens: DataFrame, slack: int = 0) -> DataFrame:
    """``doc, phrase, start``: places where the rarest terms of a window line up.

    ``slack`` allows each further term to stand that many words away from its
    place, which gives proximity matches: passages with words added, dropped
    or swapped.
    """
    anchors = stored(_anchors(windows, tokens))
    postings = stored(tokens.join(stored(anchors.select("term").distinct()), "term"))
    first = anchors.where("rank = 1").join(postings, "term").select("doc", "phrase", (F.col("at") - F.col("offset")).alias("start"))
    further = F.collect_list(F.when(F.col("rank") > 1, F.struct("rank", "term", "offset")))
    found = first.join(anchors.groupBy("phrase").agg(F.array_sort(further).alias("more")), "phrase")

    def narrowed(found: DataFrame, place: int) -> DataFrame:
        term = F.get("more", F.lit(place))
        expected = F.col("start") + term["offset"]
        open_ = found.where(term.isNotNull()).withColumn("term", term["term"])
        open_ = open_.withColumn("at", F.explode(F.sequence(expected - slack, expected + slack)))
        met = open_.join(postings, ["doc", "term", "at"], "left_semi").drop("term", "at")
        return (met.distinct() if slack else met).unionByName(found.where(term.isNull()))

    found = reduce(narrowed, range(ANCHORS - 1), found)
    return found.select("doc", "phrase", "start").distinct()


def near_passages(docs: DataFrame, windows: DataFrame, slack: int, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Proximity matches: ``id, phrase, start``, where a window's rarest terms stand within ``slack`` words of their places."""
    tokens = _tokens(docs.select(F.col(id_column).alias("doc"), text), text)
    return aligned(windows, tokens, slack).withColumnRenamed("doc", id_column)


def match_passages(docs: DataFrame, windows: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Adds ``n_words`` and ``matches``, every exact occurrence of a window in the document.

    A match has ``start`` (0-based word), ``length``, ``phrase`` and ``items``.
    Null and empty texts have no words and no matches. Repeated ids are safe:
    each row is compared with its own text. Input columns named ``n_words``
    or ``matches`` are replaced.
    """
    windows = stored(windows)
    key = F.xxhash64(F.col(id_column))
    tokens = _tokens(docs.select(key.alias("doc"), text), text)
    near = aligned(windows, tokens).where("start >= 0").join(windows, "phrase")
    candidates = near.groupBy("doc").agg(F.collect_list(F.struct("start", "length", "phrase", "items")).alias("near"))
    kept = [F.col(f"row.`{c}`") for c in docs.columns if c not in ("n_words", "matches")]

    def same(match: Column) -> Column:
        return F.array_join(F.slice("w", match["start"] + 1, match["length"]), " ") == match["phrase"]

    return (
        docs.select(F.struct("*").alias("row"), key.alias("doc"))
        .join(candidates, "doc", "left")
        .withColumn("w", words(F.col(f"row.`{text}`")))
        .select(*kept, F.size("w").cast("long").alias("n_words"), F.coalesce(F.filter("near", same), F.array()).alias("matches"))
    )


def words_hit(matches: str = "matches") -> Column:
    """How many words of a document lie in any match."""
    covered = F.transform(matches, lambda m: F.sequence(m["start"], m["start"] + m["length"] - 1))
    return F.size(F.array_distinct(F.flatten(covered))).cast("long")
