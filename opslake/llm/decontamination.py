"""Detect benchmark contamination in documents using a prefix-filtered set similarity join.

Each window of a benchmark item is a set of word shingles, sorted by ascending corpus frequency. The
window's *slack* is the number of shingles a matching passage may be missing, so a match must contain
one of the slack + 1 rarest (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection",
WWW 2008). Only this prefix is joined. A shingle's offset in the window bounds where the passage can
start and how many words must follow. Candidates that pass this positional filter are verified
against the actual words.

The corpus is scanned twice, to count shingles and to probe the index, and is never shuffled. The
benchmark can be any size: only bounded-size Bloom filters have to be broadcast, and joins are salted
to handle skew from passages that many documents share.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from opslake.llm.batches import (
    DOCUMENT_KEY,
    to_keyed_rows,
    map_texts,
    scan_texts,
    stored,
    version_hash,
)
from opslake.llm.bloom import BloomFilter, broadcast_bloom_filter
from opslake.llm.words import Words, lists, sizes_to_offsets, concat_ranges, hash_ngrams
from opslake.operators.joins import join_on, lookup_join, salted_join

SHINGLE_WORDS = 3

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_ANCHORS_TYPE = "array<struct<shingle long, position long, context array<string>>>"


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows of ``docs`` that :func:`find_contamination` flags and keep the rest unchanged."""
    contaminated = find_contamination(docs, benchmark, **options).filter(
        F.size("spans") > 0
    )
    contaminated = stored(contaminated.select(*DOCUMENT_KEY).distinct()).hint(
        "shuffle_hash"
    )
    return join_on(
        to_keyed_rows(docs), contaminated, DOCUMENT_KEY, "anti", match_nulls=True
    ).select("row.*")


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, *, window: int = 10, containment: float = 1.0
) -> DataFrame:
    """Find the overlap between each row of ``docs`` and ``benchmark`` (``item_id``, ``text``).

    Words are runs of ASCII alphanumeric and non-ASCII characters, with only A to Z lowercased. Each
    item is split into sliding windows of ``window`` words; a shorter item forms a single window.

    A passage of the same length as a window matches if it contains at least the ``containment``
    fraction of the window's shingles, each shifted by no more than the number allowed to be missing.
    A value of 1 requires an exact match. Lower values also find copies with substituted, inserted or
    deleted words, and work best when ``window`` covers whole items. Returns ``doc_id``, ``version``,
    ``n_words``, the matched word ``spans`` (merged, end exclusive) and the sorted matching ``items``.

    Null and empty texts have no words in either input. Duplicate items count once, and an item with
    a null id produces spans but is not listed. The result has one row per row of ``docs``.
    """
    if window < 1 or not 0 < containment <= 1:
        raise ValueError(
            "window must be positive, and containment above 0 and at most 1."
        )
    windows = stored(_build_benchmark_windows(benchmark, window))
    distinct_widths = windows.select(
        F.least(F.size("words"), F.lit(SHINGLE_WORDS))
    ).distinct()
    widths = [width for (width,) in distinct_widths.collect()] or [SHINGLE_WORDS]
    prefix_index = stored(
        _build_prefix_index(windows, docs, widths, 1 - Fraction(str(containment)))
    )
    doc_anchors = _find_anchors(docs, prefix_index, widths, window)
    doc_anchors = stored(doc_anchors.withColumn("row", F.monotonically_increasing_id()))

    anchors = doc_anchors.select("row", "n_words", F.inline("anchors"))
    matches = stored(
        _verify_candidates(
            salted_join(anchors, prefix_index, ["shingle"]), window, containment == 1
        )
    )

    matched_items = salted_join(
        matches.select("row", "words"), windows.select("words", "item_id"), ["words"]
    )
    items_by_row = matched_items.groupBy("row").agg(
        F.array_sort(F.collect_set("item_id")).alias("items")
    )
    joined = doc_anchors.join(_merge_spans(matches), "row", "left").join(
        items_by_row, "row", "left"
    )
    array_columns = (
        F.coalesce(name, F.array()).alias(name) for name in ("spans", "items")
    )
    return joined.select(*DOCUMENT_KEY, "n_words", *array_columns)


def _words(texts: pa.StringArray) -> Words:
    return Words.split(pc.ascii_lower(texts), _SEPARATORS)


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return one row per window: ``item_id``, ``words`` and hashed ``shingles`` in text order."""

    def extract_windows(texts: pa.StringArray, item_ids: pa.Array) -> list:
        words = _words(texts)
        item_indices = words.owners()
        hashes = words.hashes()
        window_sizes = np.minimum(words.counts, window)[item_indices]
        widths = np.minimum(window_sizes, SHINGLE_WORDS)
        ngrams_by_width = [
            hash_ngrams(hashes, width + 1) for width in range(SHINGLE_WORDS)
        ]
        shingles = np.choose(widths - 1, ngrams_by_width).view(np.int64)
        starts = np.flatnonzero(words.remaining() >= window_sizes)
        window_sizes, shingle_counts = (
            window_sizes[starts],
            (window_sizes - widths + 1)[starts],
        )
        return [
            item_ids.take(item_indices[starts]),
            lists(
                words.strings(concat_ranges(starts, window_sizes)),
                sizes_to_offsets(window_sizes),
            ),
            lists(
                shingles[concat_ranges(starts, shingle_counts)],
                sizes_to_offsets(shingle_counts),
            ),
        ]

    fields = StructType.fromDDL("words array<string>, shingles array<long>")
    schema = StructType([*benchmark.select("item_id").schema, *fields])
    return scan_texts(benchmark, extract_windows, schema, ["item_id"])


def _filter_shingles(
    words: Words, widths: Sequence[int], bloom_filter: BloomFilter
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start positions and hashes of shingles that pass the Bloom filter, in text order."""
    hashes = words.hashes()
    positions = []
    shingles = []
    for width in widths:
        ngram_hashes = hash_ngrams(hashes, width)
        candidates = bloom_filter.admitted(ngram_hashes)
        text_ends = words.bounds[
            np.searchsorted(words.bounds, candidates, side="right")
        ]
        positions.append(candidates[candidates + width <= text_ends])
        shingles.append(ngram_hashes[positions[-1]])
    order = np.argsort(np.concatenate(positions))
    return np.concatenate(positions)[order], np.concatenate(shingles)[order].view(
        np.int64
    )


def _build_prefix_index(
    windows: DataFrame, docs: DataFrame, widths: Sequence[int], slack_ratio: Fraction
) -> DataFrame:
    """Index distinct windows by prefix ``shingle``, with their ``slack`` and each allowed ``offset``.

    Shingles absent from the corpus sort first in the prefix and are dropped, as they cannot match.
    """
    window_shingles = windows.select(
        "words", F.posexplode("shingles").alias("offset", "shingle")
    )
    bloom_filter = broadcast_bloom_filter(window_shingles, "shingle")

    def count_shingles(texts: pa.StringArray) -> tuple:
        _, shingles = _filter_shingles(_words(texts), widths, bloom_filter.value)
        return np.unique(shingles, return_counts=True)

    partial_counts = scan_texts(docs, count_shingles, "shingle long, uses long")
    shingle_counts = stored(
        partial_counts.groupBy("shingle").agg(F.sum("uses").alias("uses"))
    )
    sort_key = F.struct(F.coalesce("uses", F.lit(0)).alias("uses"), "shingle", "offset")
    by_window = lookup_join(window_shingles, shingle_counts, ["shingle"]).groupBy(
        "words"
    )
    ranked = by_window.agg(F.array_sort(F.collect_set(sort_key)).alias("ranked"))
    slack = F.expr(
        f"int(decimal(size(ranked)) * {slack_ratio.numerator} div {slack_ratio.denominator})"
    )
    prefixes = ranked.withColumn("slack", slack).selectExpr(
        "words",
        "slack",
        "size(ranked) - 1 AS last",
        "inline(slice(ranked, 1, slack + 1))",
    )
    offsets_sql = (
        "explode(sequence(greatest(offset - slack, 0), least(offset + slack, last)))"
    )
    return prefixes.filter("uses > 0").selectExpr(
        "words", "slack", "shingle", f"{offsets_sql} AS offset"
    )


def _find_anchors(
    docs: DataFrame, prefix_index: DataFrame, widths: Sequence[int], window: int
) -> DataFrame:
    """Find each document's ``anchors``: candidate prefix shingles and their surrounding words."""
    bloom_filter = broadcast_bloom_filter(prefix_index, "shingle")

    def extract_anchors(texts: pa.StringArray) -> list:
        words = _words(texts)
        positions, shingles = _filter_shingles(words, widths, bloom_filter.value)
        doc_indices = np.searchsorted(words.bounds, positions, side="right") - 1
        context_starts = np.maximum(positions - (window - 1), words.bounds[doc_indices])
        context_sizes = (
            np.minimum(positions + window, words.bounds[doc_indices + 1])
            - context_starts
        )
        context = lists(
            words.strings(concat_ranges(context_starts, context_sizes)),
            sizes_to_offsets(context_sizes),
        )
        anchors = pa.StructArray.from_arrays(
            [shingles, positions - words.bounds[doc_indices], context],
            ["shingle", "position", "context"],
        )
        return [words.counts, lists(anchors, np.searchsorted(positions, words.bounds))]

    versioned_docs = docs.select("doc_id", version_hash(), "text")
    return map_texts(
        versioned_docs,
        extract_anchors,
        f"n_words long, anchors {_ANCHORS_TYPE}",
        DOCUMENT_KEY,
    )


def _verify_candidates(
    candidates: DataFrame, window: int, exact_match: bool
) -> DataFrame:
    """Return ``row``, ``start``, ``end`` and the window's ``words`` for each matching passage."""
    start = F.col("position") - F.col("offset")
    size = F.size("words")
    start_in_context = F.least("position", F.lit(window - 1)) - F.col("offset") + 1
    in_bounds = (start >= 0) & (start + size <= F.col("n_words"))
    passage = F.when(in_bounds, F.slice("context", start_in_context.cast("int"), size))
    passages = candidates.withColumns(
        {"start": start, "end": start + size, "passage": passage}
    )
    if exact_match:
        matches = passages.filter("passage = words")
    else:
        # Several prefix shingles can yield the same passage, so deduplicate before verifying.
        unique_passages = passages.dropna(subset="passage").dropDuplicates(
            ["row", "start", "words"]
        )
        matches = unique_passages.filter(_count_missing_shingles() <= F.col("slack"))
    return matches.select("row", "start", "end", "words")


def _count_missing_shingles() -> Column:
    """Count the shingles of ``words`` not found in ``passage`` within ``slack`` of their offsets."""
    last_offset = F.greatest(F.size("words") - SHINGLE_WORDS, F.lit(0))
    slack = F.col("slack")

    def is_missing(offset: Column) -> Column:
        shingle = F.slice("words", offset + 1, SHINGLE_WORDS)
        allowed_offsets = F.sequence(
            F.greatest(offset - slack, F.lit(0)), F.least(offset + slack, last_offset)
        )
        return ~F.exists(
            allowed_offsets,
            lambda i: F.slice("passage", i + 1, SHINGLE_WORDS) == shingle,
        )

    return F.size(F.filter(F.sequence(F.lit(0), last_offset), is_missing))


def _merge_spans(matches: DataFrame) -> DataFrame:
    """Merge each row's overlapping or adjacent matches into sorted ``spans``."""
    window_spec = Window.partitionBy("row").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_gaps = matches.withColumn("gap", F.col("start") > prev_max_end)
    by_run = with_gaps.withColumn("run", F.count_if("gap").over(window_spec)).groupBy(
        "row", "run"
    )
    spans_by_row = by_run.agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    ).groupBy("row")
    return spans_by_row.agg(
        F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans")
    )
