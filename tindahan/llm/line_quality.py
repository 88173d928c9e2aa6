"""Quality rules from line frequency: lines that many documents of a host repeat are removed, depleted documents rejected.

Lines are normalised and hashed together with their host. A line counts once
for each *different* document that holds it, so that a much-copied page does not
turn its own sentences into boilerplate. A document with a fifth of its text in
lines that few others hold is different from all others, however many notices it
shares with them. One with less is a copy or near copy, and copies of a page are
told by the frequent lines that they have in common: they count once together.
Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tindahan.llm.tables import WHITE, bind, stored, whole, without

SYMBOLS = "#*$%&|<>"
#: A line that more different documents of a host hold than this is boilerplate.
MAX_DOCUMENTS = 20
#: Share of its text that a document has in common with others if it is a copy or near copy.
ALIKE = 0.8
#: A document must keep this share of its word characters when its boilerplate is gone.
MIN_LEFT = 0.3
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(without(text, WHITE[1:], " "), " "), "")


def solid_length(text: Column) -> Column:
    """Code points outside white space."""
    return F.length(without(text, WHITE))


def repeated_words(words: Column) -> Column:
    """Words that lie in a 3-word window which the text holds twice or more."""

    def covered(windows: Column) -> Column:
        ranked = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def places(s: Column) -> Column:
            def again(p: Column, i: Column) -> Column:
                before = (i > 0) & (F.get(s, F.greatest(i - 1, F.lit(0)))["h"] == p["h"])
                return before | F.coalesce(F.get(s, i + 1)["h"] == p["h"], F.lit(False))

            return F.array_sort(F.transform(F.filter(s, again), lambda p: p["i"]))

        def step(total: Column, at: Column) -> Column:
            return F.struct((total["n"] + F.least(F.lit(3), at - total["last"])).alias("n"), at.alias("last"))

        start = F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last"))
        return F.aggregate(bind(ranked, places), start, step, lambda total: total["n"])

    def windows(w: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2))
        )

    def counted(h: Column) -> Column:
        return F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h))

    return bind(words, lambda w: F.when(F.size(w) < 3, 0).otherwise(bind(windows(w), counted)))


def base_counts(text: Column) -> dict[str, Column]:
    """Word and line counts of one text; a null text has none."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: solid_length(line) > 0)
    counts = bind(
        words_of(text),
        lambda w: F.struct(F.size(w).cast("bigint").alias("n_words"), repeated_words(w).cast("bigint").alias("n_repeat_words")),
    )
    return {
        "counts": counts,
        "word_chars": solid_length(text).cast("bigint"),
        "n_symbols": (F.length(text) - F.length(without(text, SYMBOLS))).cast("bigint"),
        "n_dup_lines": bind(lines, lambda kept: F.size(kept) - F.size(F.array_distinct(kept))).cast("bigint"),
    }


def line_key(line: Column, host: Column) -> Column:
    """Hash of a line within its host, blind to case and to the width of white space."""
    return F.xxhash64(F.lower(F.trim(F.regexp_replace(line, r"[\x20\x09-\x0D]+", " "))), host)


def boilerplate(docs: DataFrame, id_col: str, text_col: str, host_col: str, max_documents: int) -> DataFrame:
    """Per document ``id`` with any: ``lines`` (hashes of its boilerplate lines) and ``chars`` (their characters)."""
    lines = F.filter(F.split(F.coalesce(F.col(text_col), F.lit("")), "\n"), lambda line: solid_length(line) > 0)
    keyed = F.transform(lines, lambda line: F.struct(line_key(line, F.col(host_col)).alias("line"), solid_length(line).alias("chars")))
    total = F.aggregate("keyed", F.lit(0), lambda n, k: n + k["chars"]).alias("total")
    found = stored(docs.select(F.col(id_col).alias("id"), keyed.alias("keyed")).select("id", total, F.inline("keyed")), "lines")

    once = found.select("id", "line").distinct()
    frequent = once.groupBy("line").count().where(F.col("count") > max_documents).select("line")
    shared = found.join(frequent, "line", "left_semi").groupBy("id", "line").agg(F.sum("chars").alias("chars"), F.first("total").alias("total"))
    held = F.collect_list(F.struct("line", "chars"))
    per_document = stored(shared.groupBy("id").agg(held.alias("held"), F.sum("chars").alias("in_common"), F.first("total").alias("total")), "shared")

    copy = F.col("in_common") >= ALIKE * F.col("total")
    identity = F.when(copy, F.array_min(F.transform("held", lambda h: h["line"]))).otherwise(F.xxhash64("id"))
    different = per_document.select(identity.alias("document"), F.inline("held")).select("line", "document").distinct()
    repeated = different.groupBy("line").count().where(F.col("count") > max_documents).select("line")
    return (
        per_document.select("id", F.inline("held")).join(repeated, "line", "left_semi")
        .groupBy("id").agg(F.collect_list("line").alias("lines"), F.sum("chars").alias("chars"))
    )


def _judged(docs: DataFrame, id_col: str, text_col: str, host_col: str, max_documents: int) -> DataFrame:
    """Each document as ``row`` with its counts, its boilerplate (``lines``, ``chars``) and the verdict."""
    counted = whole(docs).select("row", *[v.alias(k) for k, v in base_counts(F.col("row")[text_col]).items()])
    removed = boilerplate(docs, id_col, text_col, host_col, max_documents)
    joined = counted.join(removed, F.col("row")[id_col].eqNullSafe(F.col("id")), "left")
    words, repeated = F.col("counts.n_words"), F.col("counts.n_repeat_words")
    failed = (words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * words)
    left = F.col("word_chars") - F.coalesce("chars", F.lit(0))
    return joined.withColumn("base_failed", failed).withColumn("kept", ~failed & (left >= MIN_LEFT * F.col("word_chars")))


def assess(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source", max_documents: int = MAX_DOCUMENTS
) -> DataFrame:
    """One row per document: its counts, whether it fails the base rules, and whether it is kept.

    A document is kept when it has at least 50 words, at most half of them in
    repeated 3-word windows, and at least 30 % of its word characters outside
    boilerplate lines. A null text has no words and fails. A null host is a
    host of its own. Exact repeats of a row count once in line frequency; rows
    that share an id but differ in text share the characters removed. Texts of
    any length are read whole; an empty table gives an empty result; other
    columns are ignored.
    """
    judged = _judged(docs.select(id_col, text_col, host_col), id_col, text_col, host_col, max_documents)
    return judged.select(
        F.col("row")[id_col].alias("doc_id"), "counts.n_words", "word_chars", "n_symbols", "n_dup_lines", "counts.n_repeat_words",
        F.coalesce("chars", F.lit(0)).alias("boilerplate_chars"), "base_failed", "kept",
    )


def clean(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source", max_documents: int = MAX_DOCUMENTS
) -> DataFrame:
    """The documents that ``assess`` keeps, all columns, with their boilerplate lines taken out of the text.

    Odd rows are treated as in ``assess``: null and empty texts go, repeated rows stay or go together.
    """
    good = _judged(docs, id_col, text_col, host_col, max_documents).where("kept")
    old = F.col("row")[text_col]
    left = F.filter(F.split(old, "\n"), lambda line: ~F.array_contains("lines", line_key(line, F.col("row")[host_col])))
    text = F.when(F.col("lines").isNull(), old).otherwise(F.array_join(left, "\n"))
    return good.select(*[text.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns])
