"""Multi-party dialogues as training examples, once from each speaker's side.

For every participant the dialogue is rendered with that speaker as the
assistant and everyone else as a named user.  A mask gives the stretches of
text that the assistant wrote, which are the ones to learn from.

Long dialogues are cut into segments of consecutive turns, so that no row holds
an unbounded conversation.  Every participant gets every segment, silent or not,
so the segments of one speaker together are the whole dialogue.  A segment opens
with what frames it: the narrators' turns so far and the last turns before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SEGMENT_TURNS = 64
#: Turns before a segment that are shown again at its start.
CONTEXT_TURNS = 16
_SEGMENT = ["conv_id", "stretch", "since", "piece"]
_NO_TURN = -1 << 62
#: Speakers whose turns frame the dialogue: shown as they are, never as the assistant.
NARRATORS = ("system",)
TURN_END = "<|end|>\n"


def _heading(role: Column, speaker: Column) -> Column:
    return (F.when(role == speaker, F.lit("<|assistant|>\n"))
            .when(role.isin(*NARRATORS), F.concat(F.lit("<|"), role, F.lit("|>\n")))
            .otherwise(F.concat(F.lit("<|user name="), role, F.lit("|>\n"))))


def rotate_perspectives(turns: DataFrame, segment_turns: int = SEGMENT_TURNS) -> DataFrame:
    """Render ``turns`` (``conv_id, turn, role, text``) from each participant's side.

    Returns a row for each conversation, segment and participant: ``conv_id``,
    ``segment`` (0 for the first ``segment_turns`` turn numbers), ``part``,
    ``speaker``, ``n_turns``, ``text``, ``context_end`` and ``mask``, the
    ``start`` and ``end`` (exclusive, in code points of ``text``) of what the
    speaker says, end marks included.

    Up to ``context_end`` the text repeats earlier turns, which neither the mask
    nor ``n_turns`` counts: the narrators' first ``segment_turns`` turns and the
    last ``CONTEXT_TURNS`` of all.  What follows it, joined by ``segment`` and
    ``part``, is the whole dialogue.

    Repeated rows count once.  Different rows with one turn number stay, ordered
    by role and text; where a number is used more than ``segment_turns`` times,
    its rows are spread over several parts of the segment, each ordered in
    itself.  A null role is a speaker named ``unknown``, a null text is empty,
    rows without a turn number form segments of their own (``segment`` null)
    and are no context of others, and rows without ``conv_id`` belong to no
    conversation and are left out.  A conversation in which only narrators speak
    gives no rows.
    """
    rows = (turns.where(F.col("conv_id").isNotNull())
            .select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("unknown")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
            .distinct()
            .withColumn("place", F.coalesce("turn", F.lit(_NO_TURN)))
            .withColumn("stretch", F.floor(F.col("place") / segment_turns)))
    crowded = (rows.groupBy("conv_id", "stretch", "place").count().where(F.col("count") > segment_turns)
               .groupBy("conv_id", "stretch")
               .agg(F.collect_list(F.struct("place", F.ceil(F.col("count") / segment_turns).alias("parts"))).alias("crowds")))
    # Turns go by the last crowded number up to theirs: spread if it is their own, else after all its parts.
    crowd = F.array_max(F.filter("crowds", lambda c: c["place"] <= F.col("place")))
    placed = (rows.join(crowded, ["conv_id", "stretch"], "left").withColumn("crowd", crowd)
              .withColumn("since", F.coalesce("crowd.place", F.lit(_NO_TURN)))
              .withColumn("piece", F.when(F.col("crowd.place") == F.col("place"), F.pmod(F.xxhash64("role", "text"), "crowd.parts"))
                          .otherwise(F.coalesce("crowd.parts", F.lit(0)))))
    segments = placed.groupBy(*_SEGMENT).agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("said"))
    framed = segments.join(_frames(rows, segments, segment_turns), _SEGMENT, "left")

    nothing = F.array().cast(segments.schema["said"].dataType)
    speakers = F.array_except(F.coalesce("roles", F.array_distinct("said.role")), F.array(*map(F.lit, NARRATORS)))
    sides = framed.select("conv_id", F.floor(F.col("said")[0]["turn"] / segment_turns).alias("segment"),
                          F.coalesce("part", F.lit(0)).cast("long").alias("part"), "said",
                          F.coalesce("context", nothing).alias("context"), F.explode(speakers).alias("speaker"))
    return (sides.withColumn("pieces", _pieces("said")).withColumn("opening", _joined(_pieces("context")))
            .select("conv_id", "segment", "part", "speaker", F.size("said").cast("long").alias("n_turns"),
                    F.concat("opening", _joined(F.col("pieces"))).alias("text"), F.length("opening").alias("context_end"),
                    _mask(F.col("pieces"), F.length("opening")).alias("mask")))


def _frames(rows: DataFrame, segments: DataFrame, segment_turns: int) -> DataFrame:
    """Participants, part number and earlier turns to show for the segments of long conversations.

    Only the ends of segments and narrators' turns meet in one place for a
    conversation, and of the latter no more than are shown.
    """
    long = (rows.groupBy("conv_id").agg(F.collect_set("role").alias("roles"), F.count("*").alias("n"),
                                        F.min("stretch").alias("first"), F.max("stretch").alias("last"))
            .where((F.col("first") < F.col("last")) | (F.col("n") > segment_turns)).select("conv_id", "roles"))
    ends = segments.join(long, "conv_id").select(
        *_SEGMENT, "roles", F.col("said")[0]["turn"].isNull().alias("unnumbered"), _last("said").alias("tail"),
        F.slice(F.filter("said", lambda t: t["role"].isin(*NARRATORS)), 1, segment_turns).alias("rules"))
    conversation = Window.partitionBy("conv_id", "unnumbered")
    order = conversation.orderBy(*_SEGMENT[1:])
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    known = F.coalesce(F.sum(F.size("rules")).over(before), F.lit(0))
    rules = F.slice(F.flatten(F.collect_list("rules").over(before)), 1, segment_turns)
    recent = _last(F.flatten(F.collect_list("tail").over(order.rowsBetween(-CONTEXT_TURNS, -1))))
    return (ends.withColumn("rules", F.when(known < segment_turns, F.col("rules")))
            .select(*_SEGMENT, "roles", F.sort_array(F.array_union(rules, recent)).alias("context"),
                    (F.row_number().over(order) - F.rank().over(conversation.orderBy("stretch"))).alias("part")))


def _last(said: Column | str) -> Column:
    return F.reverse(F.slice(F.reverse(said), 1, CONTEXT_TURNS))


def _pieces(said: str) -> Column:
    return F.transform(said, lambda t: F.struct(
        _heading(t["role"], F.col("speaker")).alias("heading"), F.concat(t["text"], F.lit(TURN_END)).alias("body"),
        (t["role"] == F.col("speaker")).alias("own")))


def _joined(pieces: Column) -> Column:
    return F.array_join(F.transform(pieces, lambda p: F.concat(p["heading"], p["body"])), "")


def _mask(pieces: Column, begin: Column) -> Column:
    """Where the bodies of the speaker's own turns lie in a text whose pieces start at ``begin``."""
    nothing = F.struct(begin.alias("at"), F.array().cast("array<struct<start: int, end: int>>").alias("spans"))

    def add(seen: Column, piece: Column) -> Column:
        start = seen["at"] + F.length(piece["heading"])
        end = start + F.length(piece["body"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(piece["own"], F.concat(seen["spans"], span))
                        .otherwise(seen["spans"]).alias("spans"))

    return F.aggregate(pieces, nothing, add, lambda seen: seen["spans"])


def conversation_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation from each participant's side."""
    return rotate_perspectives(spark.read.parquet(f"{tables_dir}/conversations.parquet"))
