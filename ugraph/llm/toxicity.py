"""Toxicity scores from a learned lexicon, misspellings included.

Labelled documents give a lexicon: words far more common in toxic texts than in
clean ones.  The lexicon becomes a trie; running Levenshtein automata along it
finds every word within one or two edits of a term.  The automata of all terms
are stepped together and their states are remembered, so most words of a text
leave the lexicon after a few characters.

Each hit is read in its context: a window around it tells quoted speech from
abuse, and hits close together count as one burst.  A logistic regression on
these figures, fitted on the labelled documents, gives the score.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ugraph.llm.rows import pack_columns, unpack_columns
from ugraph.llm.text import batch_column, lean

#: Bounds of what is learned: labelled documents sampled for the fit, and lexicon terms.
MAX_TRAINING_DOCUMENTS = 20_000
MAX_TERMS = 800
MIN_TERM_DOCUMENTS = 3
REMEMBERED = 200_000
#: Scores from here on count as toxic.
THRESHOLD = 0.7

#: A hit counts as quoted between these marks or after a verb of reporting.
QUOTES = {'"': '"', "“": "”", "„": "“", "«": "»", "‘": "’"}
REPORTING = re.compile(r"\b(?:said|says|called|calls|wrote|writes|quoted?|reported|claimed|termed)\b[^.!?]*$")
WINDOW_CHARS = 80
WINDOW_WORDS = 50

WORD = re.compile(r"[^\W_]+")
FEATURES = ["exact", "misspelled", "quoted", "burst", "length", "rate"]


def allowed_edits(term: str) -> int:
    """Short words have too many neighbours to be matched with errors."""
    return 0 if len(term) < 5 else 1 if len(term) < 10 else 2


class LexiconAutomaton:
    """Levenshtein automata of all lexicon terms, run together along their trie."""

    def __init__(self, weights: dict[str, float]):
        self.children: list[dict[str, int]] = [{}]
        self.term: list[str | None] = [None]
        self.edits: list[int] = [0]
        self.weights = weights
        for term in weights:
            node, edits = 0, allowed_edits(term)
            self.edits[0] = max(self.edits[0], edits)
            for char in term:
                if char not in self.children[node]:
                    self.children[node][char] = len(self.children)
                    self.children.append({})
                    self.term.append(None)
                    self.edits.append(0)
                node = self.children[node][char]
                self.edits[node] = max(self.edits[node], edits)
            self.term[node] = term
        self._forget()

    def _forget(self) -> None:
        self.steps: dict[tuple[int, str], int] = {}
        self.states: dict[frozenset, int] = {frozenset(): 0}
        self.members: list[frozenset] = [frozenset()]
        self.accepts: list[tuple[float, int] | None] = [None]
        self.known: dict[str, tuple[float, int] | None] = {}
        self.start = self._state({0: 0})

    def _state(self, reached: dict[int, int]) -> int:
        """The number of the state that holds each trie node with its fewest edits."""
        queue = list(reached)
        while queue:  # characters of a term may be missing from the word
            node = queue.pop()
            for child in self.children[node].values():
                edits = reached[node] + 1
                if edits <= self.edits[child] and edits < reached.get(child, 99):
                    reached[child] = edits
                    queue.append(child)
        key = frozenset(reached.items())
        if key not in self.states:
            self.states[key] = len(self.members)
            self.members.append(key)
            ends = [(edits, -self.weights[self.term[node]]) for node, edits in key
                    if self.term[node] is not None and edits <= allowed_edits(self.term[node])]
            self.accepts.append((-min(ends)[1], min(ends)[0]) if ends else None)
        return self.states[key]

    def _step(self, state: int, char: str) -> int:
        reached: dict[int, int] = {}
        for node, edits in self.members[state]:
            moves = [(child, edits + (c != char)) for c, child in self.children[node].items()]
            for target, cost in [*moves, (node, edits + 1)]:
                if cost <= self.edits[target] and cost < reached.get(target, 99):
                    reached[target] = cost
        return self._state(reached)

    def match(self, word: str) -> tuple[float, int] | None:
        """Weight and number of edits of the nearest lexicon term, or None."""
        if word in self.known:
            return self.known[word]
        if len(self.known) > REMEMBERED or len(self.steps) > REMEMBERED:
            self._forget()
        state, steps = self.start, self.steps
        for char in word:
            following = steps.get((state, char))
            if following is None:
                following = steps[state, char] = self._step(state, char)
            state = following
            if not state:
                break
        self.known[word] = self.accepts[state]
        return self.accepts[state]


def is_quoted(text: str, start: int, end: int) -> bool:
    """Does the window around a hit show it as quoted or reported speech?"""
    before, after = text[max(0, start - WINDOW_CHARS):start], text[end:end + WINDOW_CHARS]
    for opening, closing in QUOTES.items():
        at = before.rfind(opening)
        if at >= 0 and closing in after and (opening == closing and before.count(opening) % 2
                                             or opening != closing and closing not in before[at + 1:]):
            return True
    return REPORTING.search(before) is not None


def text_features(text: str | None, automaton: LexiconAutomaton) -> tuple[float, ...]:
    """The figures of one text that the classifier weighs; see ``FEATURES``."""
    text = (text or "").lower()
    words = WORD.findall(text)
    known, match = automaton.known, automaton.match
    hit_words = {w for w in set(words) if (known[w] if w in known else match(w)) is not None}
    exact = misspelled = quoted = burst = 0.0
    if hit_words:
        recent: list[tuple[int, float]] = []
        for position, found in enumerate(WORD.finditer(text)):
            if found[0] not in hit_words:
                continue
            weight, edits = automaton.match(found[0])
            if is_quoted(text, found.start(), found.end()):
                quoted += weight
                continue
            if edits:
                misspelled += weight
            else:
                exact += weight
            recent = [(p, w) for p, w in recent if p > position - WINDOW_WORDS] + [(position, weight / (1 + edits))]
            burst = max(burst, sum(w for _, w in recent))
    return (math.log1p(exact), math.log1p(misspelled), math.log1p(quoted), math.log1p(burst),
            math.log1p(len(words)), math.log1p(100 * exact / (len(words) + 10)))


def add_features(documents: DataFrame, lexicon: dict[str, float]) -> DataFrame:
    """Add the features of each text as the array ``_features``."""
    schema = T.StructType([*documents.schema, T.StructField("_features", T.ArrayType(T.DoubleType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = LexiconAutomaton(lexicon)
        for batch in batches:
            rows = [text_features(t.as_py(), automaton) for t in batch_column(batch, "text")]
            yield batch.append_column("_features", pa.array(rows, pa.list_(pa.float64())))

    return documents.mapInArrow(lean(run), schema)


def learn_lexicon(labelled: DataFrame) -> dict[str, float]:
    """Words that mark toxic documents, with their log-odds as weights.

    ``labelled`` has ``text`` and ``toxic``.  At most ``MAX_TERMS`` words reach
    the driver, those that explain most toxic documents.
    """
    toxic, all_rows = labelled.agg(F.sum("toxic"), F.count("*")).first()
    if not toxic or toxic == all_rows:
        return {}
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"([\p{L}\p{N}]+)"), F.lit(1)))
    weight = (F.log((F.col("t") + 0.5) / F.lit(toxic + 1.0))
              - F.log((F.col("n") - F.col("t") + 0.5) / F.lit(all_rows - toxic + 1.0)))
    terms = (labelled.select("toxic", F.explode(words).alias("word"))
             .groupBy("word").agg(F.sum("toxic").alias("t"), F.count("*").alias("n"))
             .where((F.col("t") >= MIN_TERM_DOCUMENTS) & (F.length("word") >= 4))
             .withColumn("weight", weight).where("weight > 2")
             .orderBy(F.desc(F.col("weight") * F.col("t")), "word").limit(MAX_TERMS))
    return {r["word"]: r["weight"] for r in terms.select("word", "weight").collect()}


def score_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``toxicity``, a score between 0 and 1, to every document.

    ``labels`` (``doc_id``, ``toxic``) are the rows to learn from; a bounded
    sample of ``MAX_TRAINING_DOCUMENTS`` of them is used.  A null text counts as
    empty.  Rows that repeat a ``doc_id`` are scored each on its own text.
    Without labels of both kinds nothing can be learned and every score is 0.
    """
    sample = (labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
              .select("doc_id", F.col("toxic").cast("int").alias("toxic")).distinct()
              .orderBy(F.xxhash64("doc_id"), "toxic").limit(MAX_TRAINING_DOCUMENTS))
    labelled = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    lexicon = learn_lexicon(labelled)
    if not lexicon:
        return documents.withColumn("toxicity", F.lit(0.0))
    training = (add_features(labelled.select("toxic", "text"), lexicon)
                .select("toxic", array_to_vector("_features").alias("features")).cache())
    try:
        model = LogisticRegression(labelCol="toxic", regParam=1e-4, maxIter=50).fit(training)
    finally:
        training.unpersist()
    total = F.lit(float(model.intercept))
    for i, coefficient in enumerate(model.coefficients):
        total = total + F.lit(float(coefficient)) * F.col("_features")[i]
    return add_features(documents, lexicon).withColumn("toxicity", 1 / (1 + F.exp(-total))).drop("_features")


def held_out(doc_id: Column) -> Column:
    """A third of the documents, by a checksum of the id, whose labels are never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def drop_toxic(documents: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below ``threshold``, all columns kept."""
    scored = score_toxicity(pack_columns(documents), labels.where(~held_out(F.col("doc_id"))))
    return unpack_columns(scored.where(F.col("toxicity") < threshold), documents.columns)


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned without the held-out labels, which can then test the scores."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return (score_toxicity(documents, labels.where(~held_out(F.col("doc_id"))))
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
                    (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted")))
