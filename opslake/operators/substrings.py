"""Literal substring matching that scales to any number of keywords and texts.

Keywords are grouped by length. Small groups are matched by brute force, without a shuffle. Large
groups use an n-gram index: a text can contain a keyword only if it contains all of the keyword's
n-grams, so a keyword is checked only against candidates found by an equi-join on a rare n-gram.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opslake.operators.joins import join_on, lookup_join
from opslake.operators.ordering import top_per_group
from opslake.operators.skew import sample_rows
from opslake.runtime.scratch import materialize
from opslake.runtime.session import fits_broadcast

# Approximate group size at which brute-force matching costs as much as indexing the text.
MAX_LISTED_KEYWORDS = 256

# N-gram sizes in bytes. Keywords are grouped by the largest size that fits their length.
GRAM_SIZES = (1, 2, 4, 8)


def match_keywords(
    texts: DataFrame,
    key: str,
    columns: Sequence[str],
    keywords: DataFrame,
    max_inlined: int = MAX_LISTED_KEYWORDS,
) -> DataFrame:
    """Return each ``texts`` row once per ``keyword`` found in any of ``columns``, and once for ''.

    ``texts`` must be unique by ``key``, and ``keywords`` must have a ``keyword`` column. Matching
    is case-sensitive.
    """
    valid_sizes = F.filter(
        F.lit(list(GRAM_SIZES)), lambda size: size <= F.octet_length("keyword")
    )
    sized = (
        keywords.select("keyword", F.array_max(valid_sizes).alias("size"))
        .dropna()
        .distinct()
    )
    top_keywords = top_per_group(
        sized, ["size"], ["keyword"], max_inlined + 1
    ).collect()
    indexed_sizes = sorted(
        {row.size for row in top_keywords if row.position > max_inlined}
    )
    inlined_keywords = [
        row.keyword for row in top_keywords if row.size not in indexed_sizes
    ]
    if not indexed_sizes:
        return _match_brute_force(texts, columns, inlined_keywords)
    texts = materialize(texts)
    candidates = _find_candidate_pairs(
        texts,
        key,
        columns,
        sized.filter(F.col("size").isin(indexed_sizes)),
        indexed_sizes,
    )
    joined = join_on(texts, candidates, [key], match_nulls=True)
    matches = joined.filter(_contains_keyword(F.col("keyword"), columns))
    return matches.unionByName(_match_brute_force(texts, columns, inlined_keywords))


def _match_brute_force(
    texts: DataFrame, columns: Sequence[str], keywords: list[str]
) -> DataFrame:
    """Check every keyword against every text.

    Codegen compiles this to one loop per text, so non-matching rows are never materialized.
    """
    candidates = texts.withColumn("keyword", F.explode(F.lit([*keywords, ""])))
    return candidates.filter(
        (F.col("keyword") == "") | _contains_keyword(F.col("keyword"), columns)
    )


def _contains_keyword(keyword: Column, columns: Sequence[str]) -> Column:
    return reduce(operator.or_, (F.contains(column, keyword) for column in columns))


def _find_candidate_pairs(
    texts: DataFrame,
    key: str,
    columns: Sequence[str],
    keywords: DataFrame,
    sizes: list[int],
) -> DataFrame:
    """Return the (text key, keyword) pairs where the text contains the keyword's rarest n-gram.

    Any n-gram of a keyword finds all its matches, so the rarest can be estimated from a sample.
    """

    def extract_ngrams(df: DataFrame) -> DataFrame:
        sized = df.withColumn("size", F.explode(F.lit(sizes)))
        return _explode_ngrams(sized, F.concat_ws(" ", *columns)).select(key, "gram")

    counts = (
        extract_ngrams(sample_rows(texts))
        .groupBy("gram")
        .agg(F.count("*").alias("places"))
    )
    rarest = (
        lookup_join(
            materialize(_explode_ngrams(keywords, F.col("keyword"))), counts, ["gram"]
        )
        .groupBy("keyword")
        .agg(F.min(F.struct("places", "gram"))["gram"].alias("gram"))
    )
    rarest = materialize(rarest)
    # Filter and deduplicate the text n-grams map-side to reduce the shuffle.
    text_ngrams = extract_ngrams(texts)
    keyword_ngrams = rarest.select("gram")
    if fits_broadcast(keyword_ngrams):
        text_ngrams = text_ngrams.join(
            F.broadcast(keyword_ngrams.distinct()), "gram", "left_semi"
        )
    distinct_ngrams = materialize(text_ngrams.distinct())
    keywords_by_ngram = rarest.groupBy("gram").agg(
        F.collect_list("keyword").alias("keywords")
    )
    candidates = lookup_join(distinct_ngrams, keywords_by_ngram, ["gram"], "inner")
    return candidates.select(key, F.explode("keywords").alias("keyword"))


def _explode_ngrams(df: DataFrame, text: Column) -> DataFrame:
    """Explode ``text`` into one row per n-gram of ``size`` bytes, with its hash as ``gram``.

    Bytes can be sliced at any offset in constant time. Finding the n-th character requires a scan
    from the start of the string, which makes character n-grams quadratic in the text length.
    """
    last_start = F.length("_bytes") - F.col("size") + 1
    return (
        df.withColumn("_bytes", text.cast("binary"))
        .withColumn(
            "_start",
            F.explode(F.when(last_start > 0, F.sequence(F.lit(1), last_start))),
        )
        .withColumn("gram", F.xxhash64(F.substring("_bytes", "_start", "size")))
        .drop("_bytes", "_start")
    )
