"""License notices in texts, found by fuzzy search for short phrases.

A phrase that occurs with at most k errors contains one of its k + 1 pieces
unchanged.  So the pieces are searched exactly, all at once, and only where one
occurs does a bounded-error pattern check the whole phrase and give its span.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from ugraph.llm.text import batch_column


class Notice(NamedTuple):
    """A phrase in lower-case words, the licence it shows, and how many wrong characters it may have."""
    phrase: str
    label: str
    errors: int


#: Names of licences, matched exactly and counted at every place.
NAMES = (
    Notice("mit license", "mit", 0),
    Notice("apache license", "apache", 0),
    Notice("general public license", "gpl", 0),
)
#: Wording of notices, matched with errors; these only add labels and spans.
WORDINGS = (
    Notice("licensed under the mit license", "mit", 2),
    Notice("permission is hereby granted free of charge to any person obtaining a copy", "mit", 5),
    Notice("licensed under the apache license version 2 0", "apache", 3),
    Notice("licensed under the gnu general public license version", "gpl", 4),
    Notice("gnu lesser general public license", "lgpl", 2),
    Notice("licensed under cc by 4 0", "cc-by", 1),
    Notice("licensed under cc by sa 4 0", "cc-by-sa", 1),
    Notice("licensed under cc by nc 4 0", "cc-by-nc", 1),
    Notice("redistribution and use in source and binary forms", "bsd", 4),
    Notice("mozilla public license", "mpl", 2),
)

#: Bytes outside words become spaces, A-Z lower case; bytes of characters beyond ASCII belong to words.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                    for b in range(256))


def pieces(notice: Notice) -> list[tuple[int, str]]:
    """The phrase cut into one piece more than it may have errors, with their offsets."""
    n, k = len(notice.phrase), notice.errors + 1
    cuts = [i * n // k for i in range(k + 1)]
    return [(a, notice.phrase[a:b]) for a, b in zip(cuts, cuts[1:])]


class NoticeSearch:
    """Seeds of all phrases in one automaton, and a checking pattern for each phrase."""

    def __init__(self, notices: tuple[Notice, ...]):
        self.notices = notices
        seeds: dict[str, list[tuple[int, int]]] = {}
        for number, notice in enumerate(notices):
            for offset, piece in pieces(notice):
                seeds.setdefault(piece, []).append((number, offset))
        self.seeds = ahocorasick.Automaton()
        for piece, places in seeds.items():
            self.seeds.add_word(piece, (len(piece), places))
        self.seeds.make_automaton()
        # From left to right: the best match of a window would hide what stands before it.
        self.checks = [regex.compile(rf"(?<= )(?:{regex.escape(n.phrase)}){{e<={n.errors}}}(?= )", regex.ENHANCEMATCH)
                       for n in notices]

    def find(self, line: str) -> list[tuple[int, int, int, int]]:
        """Spans ``(notice number, start, end, errors)`` in words that are joined and framed by single spaces."""
        windows: dict[int, list[list[int]]] = {}
        for last, (length, places) in self.seeds.iter(line):
            for number, offset in places:
                phrase, _, errors = self.notices[number]
                start = last + 1 - length - offset
                lo, hi = max(0, start - errors - 1), start + len(phrase) + errors + 1
                near = windows.setdefault(number, [])
                if near and lo <= near[-1][1] and errors:
                    near[-1][1] = max(hi, near[-1][1])
                elif not near or near[-1] != [lo, hi]:
                    near.append([lo, hi])
        return [(number, m.start(), m.end(), sum(m.fuzzy_counts))
                for number, near in windows.items() for lo, hi in near
                for m in self.checks[number].finditer(line, lo, hi + 1)]


def scan_text(text: bytes, search: NoticeSearch, named: int) -> tuple:
    """One row of ``find_licenses`` for a text; the first ``named`` notices of the search are names."""
    words = text.translate(_WORD_BYTES).split(b" ")
    words = [w for w in words if w]
    line = f" {b' '.join(words).decode('latin-1')} "
    spans, at, spaces = [], 0, 0
    for start, end, number, errors in sorted((s, e, n, x) for n, s, e, x in search.find(line)):
        at, spaces = start, spaces + line.count(" ", at, start)
        first = spaces - 1
        spans.append((first, first + line.count(" ", start, end) + 1, number, errors))
    spans = sorted(set(spans))
    names = [s for s in spans if s[2] < named]
    labels = {search.notices[n].label for _, _, n, _ in spans}
    score = max((1 - errors / len(search.notices[n].phrase) for _, _, n, errors in spans), default=0.0)
    return (len(words), len(names), names[0][0] if names else None, max(s[0] for s in names) if names else None,
            ",".join(sorted({search.notices[n].label for _, _, n, _ in names})), ",".join(sorted(labels)), score,
            [{"label": search.notices[n].label, "first_word": a, "end_word": b, "errors": e} for a, b, n, e in spans])


_FIELDS = [("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
           ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()),
           ("spans", pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("end_word", pa.int64()),
                                         ("errors", pa.int64())])))]
_SCHEMA = ("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
           "score double, spans array<struct<label: string, first_word: bigint, end_word: bigint, errors: bigint>>")


def find_licenses(documents: DataFrame, names: tuple[Notice, ...] = NAMES,
                  wordings: tuple[Notice, ...] = WORDINGS) -> DataFrame:
    """Licence names and notices in every text.

    Words are runs of letters, digits and characters beyond ASCII.  Per row of
    ``documents``: ``doc_id``, the number of words, the places of exact licence
    names (``n_base``, ``first_word``, ``last_word``, ``base_labels``), the
    ``labels`` of names and notices together, every span in words, and as
    ``score`` the closeness of the best match.  A null or empty text has no
    words, empty labels and score 0.
    """
    key = documents.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = NoticeSearch((*names, *wordings))
        for batch in batches:
            texts = batch_column(batch, "text").cast(pa.binary())
            rows = [scan_text(t.as_py() or b"", search, len(names)) for t in texts]
            columns = list(zip(*rows)) or [[]] * len(_FIELDS)
            yield pa.RecordBatch.from_arrays(
                [batch_column(batch, "doc_id"), *(pa.array(c, kind) for c, (_, kind) in zip(columns, _FIELDS))],
                ["doc_id", *(name for name, _ in _FIELDS)])

    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {key}, {_SCHEMA}")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence names and notices in every document."""
    return find_licenses(spark.read.parquet(f"{tables_dir}/documents.parquet"))
