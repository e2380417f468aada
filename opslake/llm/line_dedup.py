"""Delete runs of lines that occurred earlier in the corpus, found by winnowing.

A line's *windows* are the shortest runs from it and up to it that are long enough to delete. The
least line hash of each window is a fingerprint (Schleimer et al., "Winnowing", SIGMOD 2003), so two
copies of a long enough run are sure to share one. Only the positions of repeated fingerprints are
looked at again: each is extended left and right into the windows that chose it, and a window is a
match if an equal one comes earlier. Overlapping matches add up to the whole repeated run.

Positions meet only the earliest of their kind, never each other, so a passage costs the same per
copy however many documents hold it. All of this is built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opslake.llm.batches import DOCUMENT_KEY, to_keyed_rows, stored, version_hash
from opslake.operators.joins import join_on, lookup_join


def remove_repeated_runs(
    docs: DataFrame, *, min_lines: int = 3, min_words: int = 50
) -> DataFrame:
    """``docs`` without their :func:`repeated_lines`, and with its ``removed`` and ``emptied``.

    All other lines stay as they are, and so do all columns but any of these two names. A null text
    stays null, and a text of nothing but repeats keeps only its blank lines.
    """
    found = find_repeated_lines(docs, min_lines=min_lines, min_words=min_words)
    # A hash join leaves the texts unsorted. What it holds in memory is a fraction of their size.
    found = found.hint("shuffle_hash")
    marked = join_on(to_keyed_rows(docs), found, DOCUMENT_KEY, "left", match_nulls=True)
    lines = F.when(F.col("removed").isNotNull(), F.split("row.text", "\n"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "removed")
    rest = F.array_join(F.transform(kept, lambda line: F.get("lines", line)), "\n")
    text = F.when(F.col("lines").isNotNull(), rest).otherwise(F.col("row.text"))
    others = [
        name for name in docs.columns if name.lower() not in ("removed", "emptied")
    ]
    return marked.withColumn("lines", lines).select(
        *(
            (text if name.lower() == "text" else F.col("row")[name]).alias(name)
            for name in others
        ),
        F.coalesce("removed", F.array()).alias("removed"),
        F.coalesce("emptied", F.lit(False)).alias("emptied"),
    )


def find_repeated_lines(
    docs: DataFrame, *, min_lines: int = 3, min_words: int = 50
) -> DataFrame:
    """The numbers, from 0, of the lines to be ``removed`` from each text that has any.

    A run is long enough with ``min_lines`` lines or ``min_words`` words. It goes if it also starts
    earlier, by ``doc_id`` (null first) and then by line, so the first copy of every line stays.
    Lines compare exactly, by 128 bits of hash. Blank lines are skipped over and never removed.

    Rows that are equal in id and text are one document. Texts that only share an id are told apart
    and ordered by ``version``, a hash. A text is ``emptied`` if all its lines go.
    """
    if min_lines < 1 or min_words < 1:
        raise ValueError("min_lines and min_words must be positive.")
    lines = stored(
        docs.select("doc_id", version_hash(), _hash_lines(min_words).alias("lines"))
    )
    lines = lines.dropDuplicates(DOCUMENT_KEY)
    positions = stored(_select_fingerprints(lines, min_lines, min_words))

    repeated = stored(
        positions.groupBy("fingerprint").count().filter("count > 1").drop("count")
    )
    seeds = lookup_join(positions, repeated, ["fingerprint"], "inner")
    windows = stored(
        seeds.select(*DOCUMENT_KEY, "n_lines", "fingerprint", F.inline("windows"))
    )

    same = ["fingerprint", "content"]
    place = F.struct(*DOCUMENT_KEY, F.get("numbers", 0).alias("line"))
    earliest = stored(windows.groupBy(*same).agg(F.min(place).alias("earliest")))
    matches = lookup_join(windows, earliest, same, "inner").filter(
        place > F.col("earliest")
    )
    covered = F.array_sort(F.array_distinct(F.flatten(F.collect_list("numbers"))))
    found = matches.groupBy(*DOCUMENT_KEY, "n_lines").agg(covered.alias("removed"))
    emptied = (F.size("removed") == F.col("n_lines")).alias("emptied")
    return stored(found.select(*DOCUMENT_KEY, "removed", emptied))


def _hash_lines(min_words: int) -> Column:
    """The lines that are not blank. Words are only counted as far as it matters."""

    def describe(line: Column, number: Column) -> Column:
        words = F.array_remove(F.split(line, r"\s+", min_words + 1), "")
        return F.struct(
            number.alias("number"),
            F.xxhash64(line).alias("hash"),
            F.xxhash64(F.lit(1), line).alias("check"),
            F.size(words).alias("words"),
        )

    return F.filter(
        F.transform(F.split("text", "\n"), describe), lambda line: line.words > 0
    )


def _select_fingerprints(lines: DataFrame, min_lines: int, min_words: int) -> DataFrame:
    """One row per selected position, with the ``windows`` around it whose minimum it is."""

    def reach(at: Column, step: int) -> Column:
        words, size = F.lit(0), F.when(F.lit(False), 0)
        for taken in range(1, min_lines + 1):
            words += F.get("lines", at + step * (taken - 1)).words
            size = size.when(words >= (min_words if taken < min_lines else 0), taken)
        return size

    def starting(_: Column, at: Column) -> Column:
        return F.slice("lines", at + 1, reach(at, 1))

    def ending(_: Column, at: Column) -> Column:
        size = reach(at, -1)
        first = at - size + 1
        return F.when(reach(first, 1) < size, F.slice("lines", first + 1, size))

    def winnow(run: Column) -> Column:
        return F.struct(
            F.array_min(F.arrays_zip(run.hash.alias("hash"), run.number)).alias(
                "least"
            ),
            F.xxhash64(run.check).alias("content"),
            run.number.alias("numbers"),
        )

    windows = F.concat(F.transform("lines", starting), F.transform("lines", ending))
    runs = F.transform(F.array_compact(windows), winnow)
    chosen = lines.select(
        *DOCUMENT_KEY, F.size("lines").alias("n_lines"), runs.alias("runs")
    )
    chosen = chosen.select(*DOCUMENT_KEY, "n_lines", F.inline_outer("runs")).dropna(
        subset="least"
    )
    around = F.collect_list(F.struct("content", "numbers")).alias("windows")
    positions = chosen.groupBy(*DOCUMENT_KEY, "n_lines", "least").agg(around)
    return positions.withColumn("fingerprint", F.col("least.hash")).drop("least")
