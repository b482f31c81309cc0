"""Near-duplicate documents: an exact Jaccard join on word shingles that skips by set relations.

Two documents link when their sets of five-word shingles have a Jaccard
similarity of at least 3/4.  Linked sets must share some of their rarest
shingles, so those go into an index.  Two relations between sets then save most
of the work:

* The index keeps each list as one block for each position class of a shingle
  in its sets (rare ones first, frequent ones last).  A set with too few shared
  shingles up to the class that the similarity demands is skipped as a whole.
* A set is compared with its leader, the set that it shares most lists with.
  The answers of a set follow from those of a highly similar leader: by the
  triangle inequality over set differences, most pairs with other sets are
  known to link or not to, and only the rest are compared.

Equal sets count as one from the start, so copies are never paired.  Variants of
one text that are too different to link with it or each other still share most
lists.  They become satellites of that text, and two of them are compared only
if they share enough of what they add to it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ugraph.llm.components import connected_components
from ugraph.llm.text import LOWER_VALUES, SPACED_WORDS, Block, batch_column, blocks, lean, mix, ngrams, tokens
from ugraph.session import ensure_checkpoint_dir

SHINGLE_WORDS = 5
#: Frequent shingles order last in every set; which ones do decides only how much is compared.
FREQUENT_ROWS = 4
MAX_FREQUENT = 1 << 20
#: Rounds in which sets move on to the heads of their leaders; each doubles the chain that is followed.
HEAD_HOPS = 3
LEADERS_TRIED = 3
#: Sets that are not similar to their leader become its satellites if there are this many; fewer are paired in lists.
LEAST_SATELLITES = 16
COUNTED_AT_ONCE = 4_000_000
#: Id lists up to this size are sent to every task; longer ones are joined by a shuffle.
BROADCAST_BYTES = 64 << 20


def shingle_sets(block: Block) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each document of a block."""
    hashes, begin = ngrams(tokens(block, SPACED_WORDS, LOWER_VALUES), SHINGLE_WORDS, short=True)
    for lo, hi in zip(begin, begin[1:]):
        own = np.sort(hashes[lo:hi])
        yield own[np.concatenate([[True], own[1:] != own[:-1]])] if len(own) else own


def set_id(shingles: np.ndarray) -> int:
    """A 64-bit name that only equal sets share; 0 for the empty set."""
    return int(mix(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum(keepdims=True, dtype=np.uint64)
                   + np.uint64(len(shingles))).view(np.int64)[0]) if len(shingles) else 0


def index_length(n: Column | int):
    """How many shingles of a set of ``n`` enter the index: a quarter may be missing in a linked set, and some more."""
    return n // 4 + 1 + n // 16


def least_shared(n: Column) -> Column:
    """How many indexed shingles a set of ``n`` shares with any set that it links to, at least."""
    return 1 + F.floor(F.ceil(n * 3 / 4) / 16)


def summarise_sets(documents: DataFrame) -> DataFrame:
    """Per document ``doc_id``, ``n`` and ``set_id``; other rows carry ``seen``, shingles that repeat, with counts."""
    key = documents.schema["doc_id"].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "n", "set_id", "seen", "times"]
        nothing, arrays = pa.nulls, pa.list_(pa.int64())
        # One buffer for all: many small arrays would leave gaps that the worker keeps.
        pending, filled = np.empty(COUNTED_AT_ONCE, np.uint64), 0
        counted_sets: set[int] = set()
        key_type = None

        def repeated(found: np.ndarray) -> pa.RecordBatch:
            found.sort()
            # Most shingles occur once, so only what repeats the one before it is counted.
            again, times = np.unique(found[1:][found[1:] == found[:-1]], return_counts=True)
            return pa.RecordBatch.from_arrays(
                [nothing(1, key_type), nothing(1, pa.int64()), nothing(1, pa.int64()),
                 pa.array([again.view(np.int64)], arrays), pa.array([times + 1], arrays)], names)

        for batch in batches:
            ids = batch_column(batch, "doc_id")
            key_type, sizes, named = ids.type, [], []
            for block in blocks(batch_column(batch, "text")):
                for own in shingle_sets(block):
                    sizes.append(len(own))
                    named.append(set_id(own))
                    # A set that fills the buffer alone repeats nothing.
                    if named[-1] in counted_sets or len(own) > len(pending):
                        continue
                    if filled + len(own) > len(pending):
                        yield repeated(pending[:filled])
                        filled = 0
                        counted_sets.clear()
                    counted_sets.add(named[-1])
                    pending[filled:filled + len(own)] = own
                    filled += len(own)
            yield pa.RecordBatch.from_arrays([ids, pa.array(sizes, pa.int64()), pa.array(named, pa.int64()),
                                              nothing(len(ids), arrays), nothing(len(ids), arrays)], names)
        if filled:
            yield repeated(pending[:filled])

    return documents.select("doc_id", "text").mapInArrow(
        lean(run), f"doc_id {key.simpleString()}, n long, set_id long, seen array<long>, times array<long>")


def frequent_shingles(summary: DataFrame) -> np.ndarray:
    """The most frequent shingles, sorted; at most ``MAX_FREQUENT`` of them."""
    counts = (summary.where("seen IS NOT NULL").select(F.explode(F.arrays_zip("seen", "times")).alias("s"))
              .groupBy(F.col("s.seen").alias("shingle")).agg(F.sum("s.times").alias("times"))
              .where(F.col("times") >= FREQUENT_ROWS)).checkpoint()
    by_power = counts.groupBy(F.floor(F.log2("times")).alias("power")).count().collect()
    power, total = 63, 0
    for r in sorted(by_power, reverse=True):
        total += r["count"]
        if total > MAX_FREQUENT:
            break
        power = r["power"]
    rows = counts.where(F.col("times") >= F.lit(2.0) ** power).select("shingle").toArrow()
    return np.sort(rows["shingle"].to_numpy().view(np.uint64))


def index_entries(documents: DataFrame, frequent: np.ndarray) -> DataFrame:
    """The index: ``shingle`` and ``set_id`` for the first shingles of every set, rare ones before frequent ones."""
    shared = documents.sparkSession.sparkContext.broadcast(frequent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often = shared.value
        maybe = np.zeros(1 << 22, bool)
        maybe[often >> np.uint64(42)] = True
        written: set[int] = set()
        for batch in batches:
            for block in blocks(batch_column(batch, "text")):
                entries, names = [], []
                for own in shingle_sets(block):
                    name = set_id(own)
                    if not name or name in written:
                        continue
                    written.add(name)
                    late = maybe[own >> np.uint64(42)]
                    if late.any():
                        at = np.flatnonzero(late)
                        place = np.minimum(np.searchsorted(often, own[at]), len(often) - 1)
                        late[at] = often[place] == own[at]
                        own = np.concatenate([own[~late], own[late]])
                    entries.append(own[:index_length(len(own))])
                    names.append(name)
                if entries:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(entries).view(np.int64)),
                         pa.array(np.repeat(np.array(names, np.int64), [len(e) for e in entries]))],
                        ["shingle", "set_id"])
            if len(written) > 1_000_000:
                written.clear()

    return documents.select("text").mapInArrow(lean(run), "shingle long, set_id long")


def sent_if_small(ids: DataFrame) -> DataFrame:
    """Mark a checkpointed table of ids for broadcast if it is small enough; otherwise joins shuffle it."""
    return F.broadcast(ids) if ids.count() * 8 * len(ids.columns) <= BROADCAST_BYTES else ids


def stored_sets(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """``set_id`` and ``shingles`` (packed) for the documents in ``wanted`` (``doc_id``)."""
    chosen = documents.select("doc_id", "text").join(sent_if_small(wanted), "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch_column(batch, "text")):
                packed = list(shingle_sets(block))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([set_id(p) for p in packed], pa.int64()), pa.array([p.tobytes() for p in packed], pa.binary())],
                    ["set_id", "shingles"])

    return chosen.select("text").mapInArrow(lean(run), "set_id long, shingles binary")


def paired_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` (``a``, ``b``) with the shingles of both sets, ``of_a`` and ``of_b``.

    Sets are large and pairs are not, so sets that no pair needs are left out before any shuffle.
    """
    pairs = pairs.select("a", "b").distinct().checkpoint()
    a = sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("of_a")).join(sent_if_small(pairs), "a")
    b = (sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("of_b"))
         .join(sent_if_small(pairs.select("b").distinct().checkpoint()), "b"))
    return a.join(b, "b")


def each_pair(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Both sets of each pair, and which shingles of the second are in the first."""
    for x, y in zip(batch_column(batch, "of_a"), batch_column(batch, "of_b")):
        x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
        yield x, y, x[np.minimum(np.searchsorted(x, y), len(x) - 1)] == y


def compare(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Add ``differ`` (size of the symmetric difference) and ``linked`` to ``pairs`` (``a``, ``b``) of sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            differ, linked = [], []
            for x, y, both in each_pair(batch):
                common = int(both.sum())
                differ.append(len(x) + len(y) - 2 * common)
                linked.append(100 * common >= 75 * (len(x) + len(y) - common))
            yield pa.RecordBatch.from_arrays([batch_column(batch, "a"), batch_column(batch, "b"),
                                              pa.array(differ, pa.int64()), pa.array(linked, pa.bool_())],
                                             ["a", "b", "differ", "linked"])

    return paired_sets(pairs, sets).mapInArrow(lean(run), "a long, b long, differ long, linked boolean").distinct()


def additions(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """For ``pairs`` (``a``, ``b``) of sets, a row for each ``shingle`` of ``b`` that ``a`` lacks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            added = [y[~both] for _, y, both in each_pair(batch)]
            if added:
                of = pa.array(np.repeat(np.arange(len(added)), [len(x) for x in added]))
                yield pa.RecordBatch.from_arrays(
                    [batch_column(batch, "a").take(of), batch_column(batch, "b").take(of),
                     pa.array(np.concatenate(added).view(np.int64))], ["a", "b", "shingle"])

    return paired_sets(pairs, sets).mapInArrow(lean(run), "a long, b long, shingle long").distinct()


def shared_lists(entries: DataFrame) -> DataFrame:
    """The index entries (``shingle``, ``set_id``) whose shingle stands in two sets or more, with that ``length``."""
    lists = entries.repartition("shingle")
    shared = (lists.groupBy("shingle").agg(F.min("set_id").alias("first"), F.max("set_id").alias("last"),
                                           F.count("set_id").alias("length"))
              .where("first < last").select("shingle", "length"))
    return lists.join(shared, "shingle").checkpoint()


def sets_able_to_link(lists: DataFrame, sizes: DataFrame) -> DataFrame:
    """Sets that share enough to link at all, with a ``weight``.

    Of similar sets, the one whose shingles stand in the longest lists has the
    fewest of its own: it is the most central, and leads the others.
    """
    support = lists.groupBy("set_id").agg(F.count("*").alias("shared"), F.sum("length").alias("weight"))
    return (support.join(sizes, "set_id").where(F.col("shared") >= least_shared(F.col("n")))
            .select("set_id", "n", "doc_id", (F.col("weight") / F.col("n")).alias("weight"))).checkpoint()


def link_sets(entries: DataFrame, sizes: DataFrame, documents: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that connect exactly the sets that similarity connects.

    ``sizes`` has ``set_id``, ``n`` and ``doc_id`` (one document with the set).
    """
    lists = shared_lists(entries)
    able = sets_able_to_link(lists, sizes)
    sets = stored_sets(documents, able.select("doc_id")).checkpoint()
    lists = lists.drop("length").join(sent_if_small(able.select("set_id", "weight")), "set_id")
    tried = compare_with_leaders(lists, sets)
    followed = tried.where("linked")
    led = add_satellites(follow_leaders(able.select("set_id", "n"), followed), tried.where("NOT linked"))
    label = connected_components(followed.select("a", "b"))
    links = followed.select("a", "b").union(_links_of_satellites(led, label, sets))
    # A head with satellites has no component, as not all that it stands for is connected.
    heads = (led.groupBy("head").agg(F.max(F.col("n") + 7 * F.col("differ")).alias("reach"), F.max("satellite").alias("scattered"),
                                     F.min("n").alias("smallest"), F.max("n").alias("largest"))
             .join(able.select(F.col("set_id").alias("head"), "n"), "head")
             .join(label.withColumnRenamed("id", "head"), "head", "left")
             .withColumn("component", F.when(~F.col("scattered"), F.coalesce("component", "head")))).checkpoint()

    # Heads that meet in lists, each once in a list however many followers it has; connected heads need no pair.
    of_head = led.select("set_id", "head").join(heads.select("head", "component"), "head")
    met = lists.join(of_head, "set_id").select("shingle", "head", "component").distinct()
    a, b = (met.select("shingle", F.col("head").alias(x), F.col("component").alias(f"in_{x}")) for x in "ab")
    pairs = (a.join(b, "shingle").where((F.col("a") < F.col("b")) & ~F.coalesce(F.col("in_a") == F.col("in_b"), F.lit(False)))
             .groupBy("a", "b").agg(F.count("*").alias("lists")))
    close = _with_heads(pairs, heads).where(
        (F.col("lists") >= _least_met())
        & (7 * F.abs(F.col("n_a") - F.col("n_b")) <= F.col("reach_a") + F.col("reach_b")))
    compared = compare(close, sets).checkpoint()
    links = links.union(compared.where("linked").select("a", "b"))

    # Followers of heads that do not connect them all, where the triangle inequality leaves a link possible.
    open_pairs = (_with_heads(compared, heads).where("NOT linked OR scattered_a OR scattered_b")
                  .where(7 * F.col("differ") <= F.col("reach_a") + F.col("reach_b"))).checkpoint()
    if open_pairs.isEmpty():
        return links
    return links.union(_links_of_followers(open_pairs, led, links, sets))


def compare_with_leaders(lists: DataFrame, sets: DataFrame) -> DataFrame:
    """Compare each set (``a``) with those that lead most of its lists (``b``), up to the first that is similar."""
    first = lists.groupBy("shingle").agg(F.max(F.struct("weight", "set_id")).alias("leader"))
    together = (lists.join(first, "shingle").select("set_id", F.col("leader.set_id").alias("leader"))
                .where("leader != set_id").groupBy("set_id", "leader").count())
    leaders = (together.groupBy("set_id").agg(F.sort_array(F.collect_list(F.struct("count", "leader")), asc=False).alias("all"))
               .select(F.col("set_id").alias("a"), F.slice("all.leader", 1, LEADERS_TRIED).alias("leaders"))).checkpoint()
    tried = None
    for attempt in range(LEADERS_TRIED):
        waiting = leaders if tried is None else leaders.join(tried.where("linked"), "a", "left_anti")
        now = compare(waiting.select("a", F.get("leaders", F.lit(attempt)).alias("b")).where("b IS NOT NULL"), sets)
        tried = (now if tried is None else tried.union(now)).checkpoint()
    return tried


def follow_leaders(sets: DataFrame, followed: DataFrame) -> DataFrame:
    """For each set its ``head`` and by how much it may ``differ`` from it at most.

    The head is the leader, or the leader's own head while the differences add
    up to a quarter of the set's size or less.  A set without a leader is its
    own head.
    """
    led = (sets.join(followed.select(F.col("a").alias("set_id"), F.col("b").alias("head"), "differ"), "set_id", "left")
           .select("set_id", "n", F.coalesce("head", "set_id").alias("head"),
                   F.coalesce("differ", F.lit(0)).alias("differ"))).checkpoint()
    for _ in range(HEAD_HOPS):
        ahead = led.select(F.col("set_id").alias("head"), F.col("head").alias("next"), F.col("differ").alias("more"))
        near = 4 * (F.col("differ") + F.col("more")) <= F.col("n")
        led = (led.join(ahead, "head")
               .select("set_id", "n", F.when(near, F.col("next")).otherwise(F.col("head")).alias("head"),
                       F.when(near, F.col("differ") + F.col("more")).otherwise(F.col("differ")).alias("differ"))).checkpoint()
    return led


def add_satellites(led: DataFrame, unlike: DataFrame) -> DataFrame:
    """Give heads without followers to a head that they resemble but do not link to; ``satellite`` marks them.

    ``unlike`` has pairs of a set (``a``) and a leader (``b``) that are not linked.
    Each set goes to the head that most sets could go to, so that a family has
    one centre.  Centres stay heads themselves.
    """
    heads = led.where("head = set_id").select("head", "n")
    lone = heads.join(led.where("head != set_id").select("head").distinct(), "head", "left_anti")
    near = (unlike.select(F.col("a").alias("set_id"), F.col("b").alias("head"), "differ")
            .join(lone.select(F.col("head").alias("set_id"), F.col("n").alias("own")), "set_id").join(heads, "head")
            .where(3 * F.col("differ") <= F.col("own") + F.col("n"))).checkpoint()
    crowds = near.groupBy("head").agg(F.count("*").alias("crowd")).where(F.col("crowd") >= LEAST_SATELLITES)
    chosen = (near.join(crowds, "head").groupBy("set_id").agg(F.max(F.struct("crowd", "head", "differ")).alias("centre"))).checkpoint()
    chosen = chosen.join(chosen.select(F.col("centre.head").alias("set_id")).distinct(), "set_id", "left_anti")
    return (led.join(chosen, "set_id", "left")
            .select("set_id", "n", F.coalesce("centre.head", "head").alias("head"), F.coalesce("centre.differ", "differ").alias("differ"),
                    F.col("centre").isNotNull().alias("satellite"))).checkpoint()


def _links_of_satellites(led: DataFrame, label: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between the satellites of a head, and between them and its followers.

    What two sets share is at most what the head shares with either, plus what
    both add to the head.  The first is not enough for a satellite and a set of
    the head's size or more, so these must meet in additions.  For smaller sets
    it may be; those are looked up by their size.
    """
    centres = led.where("satellite").select("head").distinct()
    family = led.where("head != set_id").join(centres, "head").select("head", F.col("set_id").alias("b"), "n", "satellite").checkpoint()
    if family.isEmpty():
        return label.select(F.col("id").alias("a"), F.col("id").alias("b")).limit(0)
    added = additions(family.select(F.col("head").alias("a"), "b"), sets).select("b", "shingle").checkpoint()
    family = (family.join(added.groupBy("b").agg(F.count("*").alias("more")), "b", "left")
              .join(label.withColumnRenamed("id", "b"), "b", "left")
              .select("head", "b", "n", "satellite", (F.col("n") - F.coalesce("more", F.lit(0))).alias("common"),
                      F.coalesce("component", "b").alias("component"))).checkpoint()
    x, y = (family.select("head", *(F.col(c).alias(f"{c}_{side}") for c in family.columns[1:])) for side in "xy")
    x = x.where("satellite_x")
    apart = "component_x != component_y AND (b_x < b_y OR NOT satellite_y)"
    overlap = F.least("common_x", "common_y")
    needed = 3 * (F.col("n_x") + F.col("n_y"))
    met = (x.join(added.withColumnRenamed("b", "b_x"), "b_x").join(y.join(added.withColumnRenamed("b", "b_y"), "b_y"), ["head", "shingle"])
           .where(apart).groupBy("b_x", "b_y", "n_x", "n_y", "common_x", "common_y").agg(F.count("*").alias("met"))
           .where(7 * (overlap + F.col("met")) >= needed))
    largest = F.floor((7 * F.col("common_x") - 3 * F.col("n_x")) / 3)
    least = F.ceil(F.col("n_x") * 3 / 4)
    smaller = (x.where(largest >= least).withColumn("n_y", F.explode(F.sequence(least, largest)))
               .join(y, ["head", "n_y"]).where(apart).where(7 * overlap >= needed))
    pairs = met.select("b_x", "b_y").union(smaller.select("b_x", "b_y")).toDF("a", "b")
    return compare(pairs, sets).where("linked").select("a", "b").checkpoint()


def _with_heads(pairs: DataFrame, heads: DataFrame) -> DataFrame:
    """Add what is known of both heads.

    Linked sets differ by at most a seventh of their sizes' sum.  The reach of a
    head is the most that a follower's size and seven times its difference from
    the head come to, so heads whose followers link differ by at most a seventh
    of the sum of two reaches.
    """
    for side in ("a", "b"):
        pairs = pairs.join(heads.select(F.col("head").alias(side), *(F.col(c).alias(f"{c}_{side}")
                                                                     for c in ("reach", "n", "smallest", "largest", "scattered"))), side)
    return pairs


def _least_met() -> Column:
    """In how many lists two heads meet at least if any of their followers link.

    Linked sets of x and y shingles share 3/7 of x + y, so all but that many of
    a set's own are shared; what its index part has beyond the rest meets in
    lists.  One is taken off because index parts grow in steps.
    """
    larger, smaller = F.greatest("largest_a", "largest_b"), F.col("smallest_a") + F.col("smallest_b")
    indexed = F.floor(larger / 4) + F.floor(larger / 16) + 1
    by_overlap = indexed - larger - 1 + F.ceil(smaller * 3 / 7)
    return F.greatest(by_overlap, 1 + F.floor(F.least("smallest_a", "smallest_b") / 16))


def _links_of_followers(open_pairs: DataFrame, led: DataFrame, links: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between followers of ``a`` and ``b``, for pairs of heads that do not connect them all yet."""
    label = connected_components(links)
    for side in ("a", "b"):
        open_pairs = (open_pairs.join(label.select(F.col("id").alias(side), F.col("component").alias(f"in_{side}")), side, "left")
                      .withColumn(f"in_{side}", F.coalesce(f"in_{side}", side)))
    apart = open_pairs.where("in_a != in_b OR scattered_a OR scattered_b")
    both = (apart.select("a", "b", "differ", "n_a", "n_b", "reach_b", "in_b", "scattered_b")
            .union(apart.select("b", "a", "differ", "n_b", "n_a", "reach_a", "in_a", "scattered_a"))).checkpoint()
    follower = (led.where("head != set_id").join(label.withColumnRenamed("id", "set_id"), "set_id", "left")
                .select(F.col("head").alias("a"), F.col("set_id").alias("x"), "n", (F.col("n") + 7 * F.col("differ")).alias("reach"),
                        F.coalesce("component", "set_id").alias("in_x"))).checkpoint()
    # First each follower against the other head, then only followers that may still reach each other.
    near = _near_other_heads(both, follower, sets).checkpoint()
    to_head = compare(near.select(F.col("x").alias("a"), "b").distinct(), sets).checkpoint()
    apart = (near.drop("differ").join(to_head.withColumnRenamed("a", "x"), ["x", "b"])
             .where((~F.col("linked") | F.col("scattered_b")) & (7 * F.col("differ") <= F.col("n") + F.col("reach_b"))))
    x = apart.where("a < b").select("a", "b", "x", "in_x", F.col("n").alias("n_x"), F.col("reach").alias("reach_x"),
                                    F.col("differ").alias("x_to_b"))
    y = apart.where("a > b").select(F.col("b").alias("a"), F.col("a").alias("b"), F.col("x").alias("y"), F.col("in_x").alias("in_y"),
                                    F.col("n").alias("n_y"), F.col("reach").alias("reach_y"), F.col("differ").alias("y_to_a"))
    last = (x.join(y, ["a", "b"]).where((F.col("in_x") != F.col("in_y")) & (7 * F.col("x_to_b") <= F.col("n_x") + F.col("reach_y"))
                                        & (7 * F.col("y_to_a") <= F.col("n_y") + F.col("reach_x")))
            .select(F.col("x").alias("a"), F.col("y").alias("b")).distinct())
    return to_head.where("linked").select("a", "b").union(compare(last, sets).where("linked").select("a", "b"))


def _near_other_heads(heads: DataFrame, follower: DataFrame, sets: DataFrame) -> DataFrame:
    """Followers ``x`` of ``a`` that may be within reach of ``b``, for ``heads`` (``a``, ``b``) that are not linked.

    What ``x`` shares with ``b`` is at most what ``a`` shares with ``b``, plus
    what ``x`` and ``b`` both add to ``a``.  Where the first is not enough, only
    followers that meet ``b`` in additions are paired with it, which spares most
    of a large family.
    """
    # 14 times what the overlap of the heads lacks of the overlap that the reach demands.
    lacking = 6 * F.col("n") + 7 * F.col("n_b") - F.col("reach_b") - 7 * (F.col("n_a") + F.col("n_b") - F.col("differ"))
    possible = ((7 * F.col("differ") <= F.col("reach") + F.col("reach_b"))
                & ((F.col("in_x") != F.col("in_b")) | F.col("scattered_b")))
    columns = ["a", "b", "differ", "reach_b", "scattered_b", "x", "n", "reach", "in_x"]
    at_once = heads.join(follower, "a").where(possible & (lacking <= 0)).select(columns)
    of_heads = additions(heads, sets)
    of_followers = additions(follower.join(heads.select("a").distinct(), "a").select("a", F.col("x").alias("b")), sets)
    met = (of_followers.withColumnRenamed("b", "x").join(of_heads, ["a", "shingle"])
           .groupBy("a", "b", "x").agg(F.count("*").alias("met")))
    by_additions = (met.join(heads, ["a", "b"]).join(follower, ["a", "x"])
                    .where(possible & (lacking > 0) & (lacking <= 14 * F.col("met"))).select(columns))
    return at_once.union(by_additions)


def label_rows(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows with shingles as ``doc_id``, ``n``, ``set_id`` and ``component``, a name that linked sets share; and the others."""
    ensure_checkpoint_dir(documents.sparkSession)
    summary = summarise_sets(documents).checkpoint()
    rows = summary.where("seen IS NULL").select("doc_id", "n", "set_id")
    sizes = rows.where("n > 0").groupBy("set_id", "n").agg(F.min("doc_id").alias("doc_id")).where("doc_id IS NOT NULL")
    links = link_sets(index_entries(documents, frequent_shingles(summary)), sizes, documents)
    label = connected_components(links).withColumnRenamed("id", "set_id")
    labelled = (rows.where("n > 0").join(label, "set_id", "left")
                .select("doc_id", "n", "set_id", F.coalesce("component", "set_id").alias("component")))
    return labelled, rows.where("n = 0")


def group_near_duplicates(documents: DataFrame) -> DataFrame:
    """Group documents whose shingle sets are linked, directly or through others.

    Words are what white space separates, with A-Z in lower case.  A text of
    fewer than five words is one shingle; a null or blank text has none and
    links with nothing.  Returns ``doc_id``, ``n_shingles`` and
    ``component_id`` (the least ``doc_id`` of the group) for every row.
    """
    labelled, blank = label_rows(documents)
    least = labelled.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return (labelled.join(least, "component").select("doc_id", F.col("n").alias("n_shingles"), "component_id")
            .union(blank.select("doc_id", "n", "doc_id")))


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """The documents with one of each near-duplicate group, the one with the least ``doc_id``; all columns kept.

    Rows without ``doc_id`` cannot be named in a group and all stay.  Rows that
    share a ``doc_id`` are told apart by their shingles; of equal ones that
    stand for a group, one stays.
    """
    labelled, blank = label_rows(documents)
    named, row = labelled.where("doc_id IS NOT NULL"), F.struct("doc_id", "set_id")
    first = named.groupBy("component").agg(F.min(row).alias("first"))
    judged = (named.join(first, "component").select("doc_id", "set_id", (row == F.col("first")).alias("stays"))
              .union(blank.where("doc_id IS NOT NULL").select("doc_id", "set_id", F.lit(True)))).checkpoint()
    by_id = (judged.groupBy("doc_id").agg(F.count("*").alias("n"), F.max("stays").alias("any_stays"))
             .where("n > 1 OR NOT any_stays")).checkpoint()
    kept = documents.join(by_id.select("doc_id"), "doc_id", "left_anti").select(*documents.columns)
    shared = by_id.where("any_stays").select("doc_id")
    if shared.isEmpty():
        return kept
    rows = _with_set_ids(documents.join(shared, "doc_id", "left_semi").select(*documents.columns))
    staying = rows.join(judged.where("stays").select("doc_id", "set_id").distinct(), ["doc_id", "set_id"], "left_semi")
    return (kept.union(staying.where("set_id = 0").select("row.*"))
            .union(staying.where("set_id != 0").dropDuplicates(["doc_id", "set_id"]).select("row.*")))


def _with_set_ids(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``set_id`` and the whole ``row`` of each document."""
    rows = documents.select("doc_id", "text", F.struct(*documents.columns).alias("row"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [set_id(own) for block in blocks(batch_column(batch, "text")) for own in shingle_sets(block)]
            yield pa.RecordBatch.from_arrays([batch_column(batch, "doc_id"), pa.array(sets, pa.int64()), batch_column(batch, "row")],
                                             ["doc_id", "set_id", "row"])

    return rows.mapInArrow(lean(run), StructType([rows.schema["doc_id"], StructField("set_id", LongType()), rows.schema["row"]]))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return group_near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
