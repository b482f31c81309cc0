"""Personal data in texts: labelers vote on candidate spans, a trained classifier decides.

Strict patterns find e-mail addresses, IP addresses, payment cards and phone
numbers; those spans always stand.  Looser patterns propose further candidates,
such as ``name at host dot com`` or a phone number without a country code.  On
every candidate three labelers vote: its form, a gazetteer of known parts, and
the words before it.  Expectation-maximisation over the votes of the whole
corpus estimates how reliable each labeler is, without labelled data, and the
resulting probabilities train the span classifier.

Votes and features are small codes, so the corpus is summed up by counting
codes.  Training reads those counts, never a sample.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ugraph.llm.text import batch_column
from ugraph.session import ensure_checkpoint_dir

KINDS = ("email", "ip", "card", "phone")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_DIGIT = re.compile(r"[0-9]")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Looser forms, which count only if the classifier accepts them.
_SPELLED_EMAIL = re.compile(
    r"\b[A-Za-z0-9._%+-]{1,64} ?(?:\(at\)|\[at\]| at ) ?[A-Za-z0-9-]{1,63}"
    r"(?: ?(?:\(dot\)|\[dot\]| dot ) ?[A-Za-z0-9-]{1,63}){1,4}")
_LOCAL_PHONE = re.compile(r"(?<![0-9+.-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9.-])")
#: Occurs in every text that holds a spelled address.
_MAY_SPELL = re.compile(r"\(dot\)|\[dot\]| dot ")

#: Known parts: ends of host names, and first digits of card issuers.
HOST_ENDS = frozenset("com org net edu gov info io de fr es it nl uk eu ch at be us ca".split())
CARD_PREFIXES = ("34", "37", "4", "51", "52", "53", "54", "55", "6011", "65")
CUES = {
    "email": re.compile(r"(?:e-?mail|mail|contact|write|address|reach)\W+(?:\w+\W+){0,3}$", re.I),
    "ip": re.compile(r"(?:\bip\b|host|server|address|login|from)\W+(?:\w+\W+){0,3}$", re.I),
    "card": re.compile(r"(?:card|visa|credit|debit|amex|payment)\W+(?:\w+\W+){0,3}$", re.I),
    "phone": re.compile(r"(?:phone|tel|call|mobile|cell|fax|dial)\W+(?:\w+\W+){0,3}$", re.I),
}
CUE_CHARS = 60


def passes_luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else d * 2 - 9 * (d > 4)
    return total % 10 == 0


def only_digits(text: str) -> str:
    return "".join(c for c in text if c in "0123456789")


def find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, found from their ``@`` backwards so that long words cost nothing."""
    end = 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            yield start, (end := m.end())


def find_certain(text: str) -> list[tuple[int, int, str]]:
    """Spans of the strict patterns: start, end (exclusive) and kind, by start and then kind as listed."""
    spans = [(*span, "email") for span in find_emails(text)] if "@" in text else []
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
                spans.append((m.start(), m.end(), "ip"))
        for m in _CARD.finditer(text):
            if 14 <= len(m[0]) and 14 <= len(digits := only_digits(m[0])) <= 19 and passes_luhn(digits):
                spans.append((m.start(), m.end(), "card"))
        if "+" in text:
            for m in _PHONE.finditer(text):
                if 10 <= len(only_digits(m[0])) <= 15:
                    spans.append((m.start(), m.end(), "phone"))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def find_possible(text: str, certain: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """Spans of the looser patterns that no certain span touches."""
    found = []
    if _MAY_SPELL.search(text):
        found += [(m.start(), m.end(), "email") for m in _SPELLED_EMAIL.finditer(text)]
    if _DIGIT.search(text):
        found += [(m.start(), m.end(), "phone") for m in _LOCAL_PHONE.finditer(text)]
    # The spans that begin before a candidate ends touch it if the furthest of their ends lies behind its start.
    starts, ends = [a for a, _, _ in certain], [0, *accumulate((b for _, b, _ in certain), max)]
    return [s for s in found if ends[bisect_left(starts, s[1])] <= s[0]]


class Votes(NamedTuple):
    """What the labelers say of a candidate: 1 for, 0 against, 2 no opinion."""
    form: int
    gazetteer: int
    context: int


def vote(text: str, start: int, end: int, kind: str, certain: bool) -> Votes:
    span = text[start:end]
    if kind == "email":
        last = re.split(r"[^A-Za-z0-9-]+", span.rstrip("])"))[-1].lower()
        known = int(last in HOST_ENDS)
    elif kind == "card":
        known = int(span.startswith(CARD_PREFIXES))
    elif kind == "ip":
        known = int(not span.startswith(("0.", "255.")))
    else:
        known = 2 if certain else int(only_digits(span)[0] not in "01")
    return Votes(int(certain), known, 1 if CUES[kind].search(text[max(0, start - CUE_CHARS):start]) else 2)


def features(text: str, start: int, end: int, kind: str, votes: Votes) -> tuple[int, ...]:
    """Binary features of a span for the classifier: kind, votes, and what surrounds it."""
    before, after = text[start - 1:start] if start else "", text[end:end + 1]
    return (*(int(kind == k) for k in KINDS), int(votes.form == 1), int(votes.gazetteer == 1),
            int(votes.gazetteer == 0), int(votes.context == 1), int(not before or before in " \n\t(<\"'"),
            int(not after or after in " \n\t.,;:)>\"'"))


def span_code(votes: Votes, bits: tuple[int, ...]) -> int:
    """Votes and features in one number, for counting."""
    code = votes.form + 3 * votes.gazetteer + 9 * votes.context
    return code + 27 * sum(bit << i for i, bit in enumerate(bits))


def read_code(code: int) -> tuple[Votes, list[int]]:
    rest, bits = code % 27, code // 27
    return Votes(rest % 3, rest // 3 % 3, rest // 9), [bits >> i & 1 for i in range(len(KINDS) + 6)]


def estimate_truth(votes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over vote patterns.

    Returns for each pattern the probability that it marks personal data, and
    the reliability of each labeler: how often it votes 1, 0 or 2 on real and
    on false candidates.
    """
    for_, against = (votes == 1).sum(1), (votes == 0).sum(1)
    truth = np.clip((for_ + 0.5) / (for_ + against + 1.0), 0.05, 0.95)
    rates = np.zeros((votes.shape[1], 2, 3))
    for _ in range(rounds):
        share = np.array([((1 - truth) * counts).sum(), (truth * counts).sum()]) + 1
        for j in range(votes.shape[1]):
            for v in range(3):
                here = counts * (votes[:, j] == v)
                rates[j, :, v] = np.array([((1 - truth) * here).sum(), (truth * here).sum()]) + 1
            rates[j] /= rates[j].sum(1, keepdims=True)
        score = np.log(share / share.sum())[None] + sum(np.log(rates[j][:, votes[:, j]]).T for j in range(votes.shape[1]))
        updated = 1 / (1 + np.exp(np.clip(score[:, 0] - score[:, 1], -50, 50)))
        if np.abs(updated - truth).max() < 1e-9:
            break
        truth = updated
    return truth, rates


def fit_classifier(bits: np.ndarray, truth: np.ndarray, counts: np.ndarray, steps: int = 50) -> np.ndarray:
    """Logistic regression on feature patterns, weighted by how often each occurs."""
    x = np.column_stack([np.ones(len(bits)), bits])
    weights = counts / counts.sum()
    w = np.zeros(x.shape[1])
    for _ in range(steps):  # Newton's method with a small ridge
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (weights * (truth - p)) - 1e-3 * w
        step = np.linalg.solve((x * (weights * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(len(w)), gradient)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return w


def accepted_codes(code_counts: list[tuple[int, int]], threshold: float = 0.5) -> list[int]:
    """Train on the counts of all codes and return those that the classifier accepts."""
    if not code_counts:
        return []
    codes, counts = [c for c, _ in code_counts], np.array([n for _, n in code_counts], float)
    votes, bits = zip(*map(read_code, codes))
    truth, _ = estimate_truth(np.array(votes), counts)
    w = fit_classifier(np.array(bits, float), truth, counts)
    score = np.column_stack([np.ones(len(bits)), np.array(bits, float)]) @ w
    return [c for c, s in zip(codes, score) if 1 / (1 + np.exp(-s)) >= threshold]


def text_candidates(text: str) -> tuple:
    certain = find_certain(text)
    spans = [(a, b, k, True) for a, b, k in certain] + [(a, b, k, False) for a, b, k in find_possible(text, certain)]
    rows = []
    for start, end, kind, sure in sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]))):
        votes = vote(text, start, end, kind, sure)
        rows.append({"kind": kind, "start": start, "end": end, "certain": sure,
                     "code": span_code(votes, features(text, start, end, kind, votes))})
    listed = ",".join(f"{k}:{a}:{b}" for a, b, k in certain)
    return (*(sum(k == kind for _, _, k in certain) for kind in KINDS), hashlib.sha256(listed.encode()).hexdigest(), rows)


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                             ("certain", pa.bool_()), ("code", pa.int64())]))


def find_candidates(documents: DataFrame) -> DataFrame:
    """Per document the counts of certain spans, their checksum, and all candidates."""
    key = documents.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "candidates"]
    kinds = [pa.int64()] * len(KINDS) + [pa.string(), _SPANS]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_candidates(t.as_py() or "") for t in batch_column(batch, "text")]
            columns = list(zip(*rows)) or [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays(
                [batch_column(batch, "doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds))], names)

    return documents.select("doc_id", "text").mapInArrow(
        run, f"doc_id {key}, {', '.join(f'n_{k} long' for k in KINDS)}, base_sha256 string, candidates "
             "array<struct<kind: string, start: bigint, end: bigint, certain: boolean, code: bigint>>")


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Personal data in every text.

    Per row of ``documents``: ``doc_id``, ``n_email``, ``n_ip``, ``n_card``,
    ``n_phone`` and ``base_sha256`` for the spans of the strict patterns, and
    ``spans``, all spans as ``kind:start:end`` in code points.  A null or empty
    text has none.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    found = find_candidates(documents).checkpoint()
    counts = found.select(F.explode("candidates.code").alias("code")).groupBy("code").count().collect()
    accepted = accepted_codes([(r["code"], r["count"]) for r in sorted(counts)])
    stand = F.filter("candidates", lambda c: c["certain"] | c["code"].isin(accepted))
    listed = F.transform(stand, lambda c: F.concat_ws(":", c["kind"], c["start"].cast("string"), c["end"].cast("string")))
    return found.select("doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", F.array_join(listed, ",").alias("spans"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document."""
    return find_personal_data(spark.read.parquet(f"{tables_dir}/documents.parquet"))
