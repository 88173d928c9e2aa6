"""Finding personal data by weak supervision.

Patterns find spans that may be an email address, an IP address, a card number
or a phone number. Labelers vote on each span: its strict pattern, lists of
known endings and prefixes, and the words before it. Nobody has labelled the
spans, so expectation-maximisation estimates from the agreement of the votes
how reliable each labeler is and how likely each span is real. A logistic
classifier learns these likelihoods from the look of the spans and decides on
those that only a loose pattern found; spans of the strict patterns always stay.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tindahan.llm.tables import stored

KINDS = ("email", "ip", "card", "phone")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: Looser forms: an address spelt out, and a phone number without its country.
SPELT = re.compile(r"(?<![\w.])[A-Za-z0-9._%+-]{1,64}\s?[(\[]at[)\]]\s?[A-Za-z0-9-]{1,63}(?:\s?(?:\.|[(\[]dot[)\]])\s?[A-Za-z0-9-]{1,63}){1,4}")
LOCAL_PHONE = re.compile(r"(?<![\w.+-])(?:\([0-9]{2,4}\)\x20?|[0-9]{2,4}[\x20.-])[0-9]{3,4}[\x20.-][0-9]{3,4}(?![\w-])")
#: Common endings of email domains.
ENDINGS = frozenset("com org net edu gov io info biz de fr es uk it nl pl ph us ca au jp br in ch at be se no".split())
#: Words that announce a kind of personal data.
ANNOUNCED = {
    "email": ("mail", "contact", "write", "reach"),
    "ip": ("ip", "address", "host", "server", "login"),
    "card": ("card", "visa", "credit", "payment", "number"),
    "phone": ("phone", "call", "tel", "mobile", "fax", "contact"),
}
#: Characters before a span in which those words count.
REACH = 40
#: Likelihood from which a loosely found span is personal data.
SURE = 0.9
#: Numbers in a span's looks.
FEATURES = 8


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of all spans that satisfy a strict pattern, in order."""
    found = []
    ended = seen = 0
    if "@" in text:
        for m in DOMAIN.finditer(text):
            before = text[max(ended, seen) : m.start()]
            start = len(before.rstrip(LOCAL)) + max(ended, seen)
            seen = m.start() + 1
            if start < m.start():
                found.append((start, 0, m.end()))
                ended = m.end()
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m.group().split(".")):
            found.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        if 14 <= len(digits := _digits(m.group())) <= 19 and _luhn(digits):
            found.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 10 <= len(_digits(m.group())) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


def loose_spans(text: str, strict: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Spans that only a loose pattern finds, clear of the strict ones."""
    starts = [s for s, _, _ in strict]
    reached = list(np.maximum.accumulate([e for _, _, e in strict])) if strict else []
    found = []
    for kind, pattern in ((0, SPELT), (3, LOCAL_PHONE)):
        for m in pattern.finditer(text):
            earlier = bisect_right(starts, m.end() - 1)
            if not earlier or reached[earlier - 1] <= m.start():
                found.append((m.start(), kind, m.end()))
    return found


def votes(text: str, kind: int, start: int, end: int, strict: bool) -> tuple[int, ...]:
    """Each labeler's vote: 1 for personal data, 0 against, -1 for no opinion."""
    span, before = text[start:end], text[max(0, start - REACH) : start].lower()
    digits = _digits(span)
    known = {
        0: lambda: re.split(r"[.\s)\]]", span)[-1].lower() in ENDINGS,
        1: lambda: not span.startswith(("0.", "127.", "255.")) and len(digits) > 5,
        2: lambda: digits[0] in "3456",
        3: lambda: 10 <= len(digits) <= 13,
    }[kind]()
    announced = any(w in before for w in ANNOUNCED[KINDS[kind]])
    return int(strict), int(known), 1 if announced else -1


def looks(text: str, kind: int, start: int, end: int) -> tuple[int, ...]:
    """Coarse features of a span, from which the classifier learns."""
    span = text[start:end]
    digits = len(_digits(span))
    return (
        *(int(kind == k) for k in range(4)), min(digits, 20) // 4, int(span[0] in "+("),
        min(3, sum(not c.isalnum() for c in span)), int(start == 0 or text[start - 1].isspace()),
    )


def estimate(patterns: np.ndarray, counts: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Likelihood of each vote pattern, and each labeler's rate of positive votes on false and on real spans."""
    said, positive = patterns >= 0, patterns == 1
    real = (positive.sum(axis=1) + 0.5) / (said.sum(axis=1) + 1)
    for _ in range(rounds):
        rates, odds = np.empty((2, patterns.shape[1])), []
        for side, share in enumerate((1 - real, real)):
            mass = (share * counts)[:, None]
            rates[side] = ((mass * positive).sum(axis=0) + (1 + side)) / ((mass * said).sum(axis=0) + 3)
            odds.append(np.log(mass.sum() + 1) + np.where(said, np.log(np.where(positive, rates[side], 1 - rates[side])), 0).sum(axis=1))
        real = 1 / (1 + np.exp(np.clip(odds[0] - odds[1], -50, 50)))
    return real, rates


def train(looks_: np.ndarray, real: np.ndarray, counts: np.ndarray, steps: int = 400) -> np.ndarray:
    """Weights of a logistic regression on weighted soft labels."""
    x = np.column_stack([looks_, np.ones(len(looks_))]).astype(float)
    weights, share = np.zeros(x.shape[1]), counts / max(1, counts.sum())
    for _ in range(steps):
        missed = real - 1 / (1 + np.exp(-np.clip(x @ weights, -50, 50)))
        weights += 0.5 * (x.T @ (missed * share) - 1e-4 * weights)
    return weights


def _joined(spans: Iterable[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[k]}:{s}:{e}" for s, k, e in sorted(spans))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: counts by kind, the strict spans' SHA-256, and all ``spans``.

    Spans read ``kind:start:end`` in code points with an exclusive end, by
    start and kind. A null text is empty; texts of any length are searched
    whole. Repeated rows and null ids are searched each on its own.
    """
    schema = (
        "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, "
        "seen array<struct<votes: array<int>, looks: array<int>, start: bigint, end: bigint, kind: int>>"
    )

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, value in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                text = value.as_py() or ""
                strict = strict_spans(text)
                spans = [(s, True) for s in strict] + [(s, False) for s in loose_spans(text, strict)]
                kinds = [k for _, k, _ in strict]
                joined = _joined(strict)
                seen = [
                    {"votes": votes(text, k, s, e, sure), "looks": looks(text, k, s, e), "start": s, "end": e, "kind": k}
                    for (s, k, e), sure in spans
                ]
                digest = hashlib.sha256(joined.encode()).hexdigest()
                rows.append((doc_id, *(kinds.count(k) for k in range(4)), digest, seen))
            names = ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "seen"]
            integers, small = pa.int64(), pa.list_(pa.int32())
            span = pa.struct([("votes", small), ("looks", small), ("start", integers), ("end", integers), ("kind", pa.int32())])
            types = [integers] * 5 + [pa.string()] + [pa.list_(span)]
            columns = zip(*rows, strict=True) if rows else [[]] * len(names)
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

    found = stored(docs.select(F.col(id_col).cast("bigint"), F.col(text_col)).mapInArrow(search, schema), "spans")
    kinds_of_span = found.select(F.explode("seen").alias("s")).groupBy("s.votes", "s.looks").count().toPandas()
    if kinds_of_span.empty:
        weights = np.zeros(FEATURES + 1)
    else:
        counts = kinds_of_span["count"].to_numpy(float)
        real, _ = estimate(np.array(kinds_of_span["votes"].to_list()), counts)
        weights = train(np.array(kinds_of_span["looks"].to_list()), real, counts)
    *slopes, constant = map(float, weights)

    def likely(s: Column) -> Column:
        products = F.zip_with(s["looks"], F.array(*map(F.lit, slopes)), lambda x, w: x * w)
        return 1 / (1 + F.exp(-F.aggregate(products, F.lit(constant), lambda a, b: a + b))) >= SURE

    stays = F.filter("seen", lambda s: (F.get(s["votes"], F.lit(0)) == 1) | likely(s))
    ordered = F.array_sort(F.transform(stays, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"))))
    kinds = F.array(*map(F.lit, KINDS))
    named = F.transform(ordered, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["end"].cast("string")))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", F.array_join(named, ",").alias("spans"))
