"""Removing passages that documents share, by content-defined chunks of lines.

Texts are cut into lines at line breaks and after sentences, so a passage is a
run of lines even inside a paragraph. A rolling hash over the last lines
decides where a piece ends, as does the end of a paragraph that is a passage by
itself; a piece too short to be a passage is joined to the ones after it. So the same run is cut the same way wherever it stands,
whether its lines are long or short, and lines put before it shift nothing
beyond the next boundary. Chunks whose hash turns up again are compared byte by
byte, and of each run of several lines all but the first are taken out.
Everything is built from DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tindahan.llm.tables import bind, stored

#: Where a text is cut into lines; each keeps the white space at its end, so that lines join to the same text.
LINE_END = r"(?<=\n)|(?<=[.!?]\x20)|(?<=[。！？])"
ENDS = ("\n", ". ", "! ", "? ", "。", "！", "？")
MARK = "\x1e"
#: Lines under the rolling hash.
ROLLED = 2
#: One window of long lines in this many ends a piece; short lines end one less often, by their length.
SPREAD = 2
#: Characters from which a chunk is a passage, about seven words. Shorter ones recur by chance.
PASSAGE_CHARS = 40
#: A line end with more text after it.
SEVERAL_LINES = r"(?:\n|[.!?]\x20|[。！？])\s*\S"
#: A chunk that makes up over one in this many of all repeated ones is dealt to several tasks.
HOT_SHARE = 500
HOT_DEALS = 64
#: Equal characters next to a chunk that show that the repeated run goes on into another line.
CONTEXT_CHARS = 32


def _lines(text: Column) -> Column:
    """The lines of a text. A mark at each cut is much quicker to split at than a pattern, where the text lacks the mark."""
    marked = reduce(lambda t, end: F.replace(t, F.lit(end), F.lit(end + MARK)), ENDS, text)
    return F.when(F.contains(text, F.lit(MARK)), F.split(text, LINE_END)).otherwise(F.split(marked, MARK))


def _joined(parts: Column, is_end: Callable[[Column, Column], Column]) -> Column:
    """Parts joined up to each for which ``is_end(part, place)`` holds, and up to the last."""
    stops = F.filter(
        F.transform(parts, lambda part, i: F.when(is_end(part, i) | (i == F.size(parts) - 1), i)), lambda i: i.isNotNull()
    )

    def run(all_stops: Column) -> Column:
        def up_to(stop: Column, k: Column) -> Column:
            first = F.when(k > 0, F.get(all_stops, F.greatest(k - 1, F.lit(0))) + 1).otherwise(0)
            return F.array_join(F.slice(parts, first + 1, stop - first + 1), "")

        return F.transform(all_stops, up_to)

    return bind(stops, run)


def chunks(text: Column) -> Column:
    """The text as an array of ``(text, key)``: each chunk, and the hash of those whose repeats are to be removed.

    Only a last chunk can be too short for a key.
    """

    def pieces(lines: Column) -> Column:
        def ends(hashes: Column) -> Column:
            def is_end(line: Column, i: Column) -> Column:
                rolled = F.xxhash64(*[F.get(hashes, F.greatest(i - k, F.lit(0))) for k in range(ROLLED)])
                one_in = F.greatest(F.lit(SPREAD), F.ceil(PASSAGE_CHARS / F.greatest(F.length(line), F.lit(1))))
                before = F.when(i > 0, F.get(lines, F.greatest(i - 1, F.lit(0)))).otherwise("\n")
                paragraph = F.length(line) + F.when(before.endswith("\n"), 0).otherwise(F.length(before))
                return (F.pmod(rolled, one_in) == 0) | (line.endswith("\n") & (paragraph >= PASSAGE_CHARS))

            return _joined(lines, is_end)

        return bind(F.transform(lines, lambda line: F.xxhash64(line)), ends)

    def is_passage(part: Column) -> Column:
        return F.length(part) >= PASSAGE_CHARS

    joined = bind(bind(_lines(F.coalesce(text, F.lit(""))), pieces), lambda parts: _joined(parts, lambda part, _: is_passage(part)))
    return F.transform(joined, lambda part: F.struct(part.alias("text"), F.when(is_passage(part), F.xxhash64(part)).alias("key")))


def _spread(rows: DataFrame, often: DataFrame, place: list[str]) -> tuple[DataFrame, DataFrame]:
    """Both tables with a column ``deal``, so that ``key`` and ``deal`` together never put a very common key in one task.

    A key is very common when it holds over one in ``HOT_SHARE`` of the counted
    rows, so the driver gets fewer than ``HOT_SHARE`` keys whatever the size.
    """
    total = often.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    hot = F.col("key").isin([r.key for r in often.where(F.col("count") * HOT_SHARE > total).select("key").collect()])
    dealt = F.when(hot, F.pmod(F.xxhash64(*place), F.lit(HOT_DEALS))).otherwise(0).cast("int")
    deals = F.explode(F.when(hot, F.sequence(F.lit(0), F.lit(HOT_DEALS - 1))).otherwise(F.array(F.lit(0))))
    return rows.withColumn("deal", dealt), often.select("key", deals.alias("deal"))


def _keyed(cut: DataFrame) -> DataFrame:
    """One row per chunk with a key, with hashes of the text just before and after it, null where that is short."""

    def hashed(side: Column) -> Column:
        return F.when(F.length(side) == CONTEXT_CHARS, F.hash(side))

    def described(chunk: Column, i: Column) -> Column:
        before = F.when(i > 0, F.right(F.get("chunks", F.greatest(i - 1, F.lit(0))).text, F.lit(CONTEXT_CHARS)))
        after = F.left(F.get("chunks", i + 1).text, F.lit(CONTEXT_CHARS))
        return F.struct("doc_id", "version", i.alias("nth"), chunk.key.alias("key"), chunk.text.alias("passage"),
                        hashed(before).alias("before"), hashed(after).alias("after"))

    return cut.select(F.inline(F.transform("chunks", described))).where("key is not null")


def _in_runs(repeated: Column) -> Column:
    """The places of those ``(nth, several)`` that hold several lines or stand next to another repeated chunk."""

    def places(nths: Column) -> Column:
        def in_run(chunk: Column) -> Column:
            return chunk.several | F.array_contains(nths, chunk.nth - 1) | F.array_contains(nths, chunk.nth + 1)

        return F.transform(F.filter(repeated, in_run), lambda chunk: chunk.nth)

    return bind(repeated.nth, places)


def remove_repeated(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``text`` without repeated passages, ``removed_chunks`` and ``removed_chars``, one row per document.

    Of equal chunks of 40 characters or more, the one in the least document id
    counts as the first, within a document the first; a null id comes first.
    Later ones are taken out where the repeated run has two lines or more: by
    themselves, with the chunk beside them, or by equal text next to the first.
    A single line or sentence that two texts share stays in both. Lines left keep
    their order; a document of repeats alone becomes empty. A null text is
    empty. Rows that repeat both id and text are one document and keep the same
    lines. Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    own = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.xxhash64(text).alias("version"), chunks(text).alias("chunks"))
    # Written, since cutting costs more than reading the chunks again, or their keys alone.
    cut = stored(own, "chunks", "zstd")
    counts = cut.select(F.explode("chunks.key").alias("key")).where("key is not null").groupBy("key").count()
    often = stored(counts.where("count > 1"), "repeated-keys")
    dealt, wanted = _spread(_keyed(cut), often, ["doc_id", "version", "nth"])
    again = stored(dealt.join(wanted.hint("shuffle_hash"), ["key", "deal"], "left_semi"), "passages", "zstd")
    place = F.struct("doc_id", "version", "nth")
    firsts = again.groupBy("key", "passage").agg(F.min(F.struct("doc_id", "version", "nth", "before", "after")).alias("first"))
    later = again.join(firsts.join(wanted, "key"), ["key", "deal", "passage"]).where(
        ~place.eqNullSafe(F.struct("first.doc_id", "first.version", "first.nth"))
    )
    goes_on = F.coalesce(F.col("before") == F.col("first.before"), F.lit(False)) | F.coalesce(F.col("after") == F.col("first.after"), F.lit(False))
    several = (goes_on | F.col("passage").rlike(SEVERAL_LINES)).alias("several")
    dropped = later.groupBy(F.col("doc_id").alias("_id"), F.col("version").alias("_version")).agg(
        F.collect_set(F.struct("nth", several)).alias("repeated")
    )
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("version") == F.col("_version"))
    gone = F.coalesce(_in_runs(F.col("repeated")), F.array().cast("array<int>"))
    marked = cut.join(dropped.hint("shuffle_hash"), same, "left").select("doc_id", "chunks", gone.alias("gone"))
    left = F.filter("chunks.text", lambda _, nth: ~F.array_contains("gone", nth))
    return marked.select(
        "doc_id",
        F.array_join(left, "").alias("text"),
        F.size("gone").alias("removed_chunks"),
        F.aggregate("gone", F.lit(0), lambda n, nth: n + F.length(F.get("chunks", nth).text)).alias("removed_chars"),
    )
