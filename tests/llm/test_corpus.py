"""Operators that look at many texts together, held against plain versions or held-out labels."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.reference import ODD_TEXTS, duplicate_groups, near_groups
from ugraph.llm import (components, decontamination, exact_duplicates, near_duplicates, perspectives, resampling,
                        toxicity)


def sentence(seed, n):
    """Made-up prose of ``n`` words."""
    rng = random.Random(seed)
    return [rng.choice("ba de fi go ku".split()) + rng.choice("la me ni so tu".split()) + str(rng.randrange(90)) for _ in range(n)]


@pytest.fixture()
def families(make_documents):
    """Made-up near copies: chains in which only neighbours are alike, copies, a shared passage, odd texts."""
    texts, rng = list(ODD_TEXTS), random.Random(5)
    for family in range(6):
        words = sentence(family, 120)
        for step in range(12):
            texts.append(" ".join(words))
            for _ in range(rng.choice([0, 1, 2, 3, 4])):
                words = list(words)
                words[rng.randrange(len(words))] = f"new{family}x{step}x{rng.random()}"
    passage = " ".join(sentence(99, 60))
    texts += [f"{passage} {' '.join(sentence(1000 + i, rng.choice([2, 10, 40])))}" for i in range(60)]
    rng.shuffle(texts)
    return make_documents(texts), list(enumerate(texts))


def test_exact_duplicates_match_plain_groups(odd_documents, given_documents, families):
    for documents, rows in ((odd_documents, list(enumerate(ODD_TEXTS))), given_documents, families):
        got = exact_duplicates.group_duplicates(documents).collect()
        assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["text_sha256"]) for r in got} == duplicate_groups(rows)
        assert all(r["kept"] == (r["doc_id"] == r["keep_id"]) for r in got) and len(got) == len(rows)


def test_texts_of_the_past_are_repeats(make_documents):
    past = make_documents(["seen before", "other"])
    new = make_documents(["new", "seenbefore", "n e w", "else"]).withColumn("doc_id", F.col("doc_id") + 100)
    got = {r["doc_id"]: (r["keep_id"], r["kept"]) for r in exact_duplicates.group_duplicates(new, past).collect()}
    assert got == {100: (102, False), 101: (0, False), 102: (102, True), 103: (103, True)}


def test_repeated_rows_leave_one(make_documents):
    documents = make_documents(["a b", "ab", "c"])
    doubled = documents.union(documents)
    assert sorted(r["doc_id"] for r in exact_duplicates.drop_duplicates(doubled).collect()) == [0, 2]
    assert exact_duplicates.drop_duplicates(doubled).schema == doubled.schema


def test_seeds_give_every_key_its_own_slot():
    rng = random.Random(2)
    keys = [[[rng.randrange(1 << 28) for _ in range(n)] for _ in "ab"] for n in range(1, 13)]
    for (a, b), seed in zip(keys, exact_duplicates.find_seeds([k[0] for k in keys], [k[1] for k in keys])):
        assert sorted((p + seed * q) % exact_duplicates._PRIME % len(a) for p, q in zip(a, b)) == list(range(len(a)))


@pytest.mark.parametrize("frequent_rows", [2, 32])
def test_near_duplicates_match_all_pairs(given_documents, families, frequent_rows, monkeypatch):
    monkeypatch.setattr(near_duplicates, "FREQUENT_ROWS", frequent_rows)
    for documents, rows in (given_documents, families):
        got = near_duplicates.group_near_duplicates(documents).collect()
        assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == near_groups(rows)
        assert len(got) == len(rows)


def test_variants_of_one_text_are_not_all_paired(make_documents, monkeypatch):
    """Made-up variants, most of them too different to link, with shorter ones and variants of variants among them."""
    rng, base = random.Random(8), sentence(7, 150)

    def edited(words, places):
        words = list(words)
        for at in rng.sample(range(len(words)), places):
            words[at] = f"new{rng.random()}"
        return words

    variants = [edited(base[:rng.choice([150, 150, 146, 135])], rng.choice([1, 3, 5, 6, 7, 8, 9, 10])) for _ in range(250)]
    variants += [edited(v, rng.choice([2, 4, 6])) for v in variants[::5]]
    texts = [" ".join(v) for v in variants]
    joined, with_heads = [], near_duplicates._with_heads

    def counted(pairs, heads):
        if "lists" in pairs.columns:
            joined.append(pairs.agg(F.coalesce(F.sum("lists"), F.lit(0))).first()[0])
        return with_heads(pairs, heads)

    monkeypatch.setattr(near_duplicates, "_with_heads", counted)
    got = near_duplicates.group_near_duplicates(make_documents(texts)).collect()
    expected = near_groups(list(enumerate(texts)))
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == expected
    assert len({least for _, least in expected.values()}) > 50
    assert sum(joined) < 100 * len(texts)


def test_one_of_each_near_group_stays(families):
    documents, rows = families
    kept = near_duplicates.drop_near_duplicates(documents)
    assert kept.schema == documents.schema
    assert {r["doc_id"] for r in kept.collect()} == {i for i, (_, least) in near_groups(rows).items() if i == least}


def test_rows_that_share_an_id_are_told_apart(make_documents):
    alike, other, third = (" ".join(sentence(i, 60)) for i in range(3))
    texts = [alike, f"{alike} end", other, f"{third} end", third, third, f"{third} more", "", "z"]
    ids = [1, 2, 2, 3, 3, 3, 4, 4, 5]
    documents = make_documents(texts).withColumn("doc_id", F.element_at(F.lit(ids), (F.col("doc_id") + 1).cast("int")).cast("long"))
    kept = near_duplicates.drop_near_duplicates(documents)
    got = sorted((r["doc_id"], r["text"]) for r in kept.collect())
    assert kept.columns == documents.columns and len(got) == 5
    assert [got[0], got[1], *got[3:]] == [(1, alike), (2, other), (4, ""), (5, "z")]
    assert got[2][0] == 3 and got[2][1].startswith(third)


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (-5, 200)]
    got = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    want = dict.fromkeys(range(41), 0) | {100 + i: 100 for i in range(30)} | {-5: -5, 200: -5}
    assert {r["id"]: r["component"] for r in got} == want and len(got) == len(want)


def test_reordered_passages_are_found(make_documents, spark):
    items = [sentence(i, 40) for i in range(5)]
    benchmark = spark.createDataFrame([*((i, " ".join(w)) for i, w in enumerate(items)), (5, "too short"), (6, None)],
                                      "item_id long, text string")
    clean = [" ".join(sentence(50 + i, 300)) for i in range(5)]
    held = [" ".join([*sentence(70, 100), *items[0], *sentence(71, 50)]),
            " ".join([*items[1][25:], *sentence(72, 30), *items[1][:25]]).upper(),
            ", ".join(w if i % 9 else "edit" for i, w in enumerate(items[2]))]
    part = " ".join([*items[3][:15], *sentence(73, 100)])
    documents = make_documents([*held, *clean, part, *ODD_TEXTS, "too short"])
    got = decontamination.find_contamination(documents, benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in got} == {(0, 0), (1, 1), (2, 2)}
    assert next(r for r in got if r["item_id"] == 1)["coverage"] == 1.0
    kept = decontamination.drop_contaminated(documents, benchmark)
    assert {r["doc_id"] for r in kept.collect()} == set(range(3, documents.count())) and kept.schema == documents.schema
    assert decontamination.find_contamination(documents, benchmark.where("item_id < 0")).count() == 0


def test_case_of_any_script_is_ignored(make_documents, spark):
    # Made-up benchmark items; every word has a letter beyond ASCII.
    items = [" ".join(f"{letters}{w}" for w in sentence(i, 30)) for i, letters in enumerate(("ñéü", "straße", "λόγος", "жук"))]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    documents = make_documents([*(t.upper() for t in items), "Ñ É Ü other words"])
    got = decontamination.find_contamination(documents, benchmark).collect()
    assert {(r["doc_id"], r["item_id"], r["coverage"]) for r in got} == {(i, i, 1.0) for i in range(4)}
    kept = decontamination.drop_contaminated(documents, benchmark).collect()
    assert [r["text"] for r in kept] == ["Ñ É Ü other words"]


def test_bytes_that_are_no_characters_are_kept(make_documents, spark):
    # Corrupted on purpose for the test.
    documents = make_documents(["x"]).withColumn("text", F.expr("cast(unhex('41FF42') as string)"))
    benchmark = spark.createDataFrame([(0, "one two three four")], "item_id long, text string")
    kept = decontamination.drop_contaminated(documents, benchmark)
    assert kept.select(F.hex("text")).first()[0] == "41FF42"


def test_tiles_are_longest_first_and_apart():
    tiles = decontamination.greedy_tiles([*range(10), *range(20, 26)], [5, 6, 7, 8, 9, None, 20, 21, 22, 23, 24, 25, None, *range(8)])
    assert sorted(t.length for t in tiles) == [6, 8]
    rng = random.Random(3)
    for _ in range(300):
        item, text = ([rng.randrange(3) for _ in range(n)] for n in (20, 30))
        used_item, used_text = set(), set()
        for n, i, t in decontamination.greedy_tiles(item, text):
            assert n >= 4 and item[i:i + n] == text[t:t + n]
            assert used_item.isdisjoint(range(i, i + n)) and used_text.isdisjoint(range(t, t + n))
            used_item.update(range(i, i + n))
            used_text.update(range(t, t + n))


def test_every_speaker_becomes_the_assistant(spark):
    # Made-up chat turns.
    turns = [(1, 0, "system", "rules"), (1, 1, "ann", "hi"), (1, 2, "bob", "yo"), (1, 3, "ann", None), (1, 3, "ann", None),
             (1, 70, "cat", "late"), (2, None, None, "lost"), (None, 1, "ann", "x"), (3, 0, "system", "alone")]
    rows = spark.createDataFrame([(*t, "y") for t in turns], "conv_id long, turn long, role string, text string, speaker string")
    got = {(r["conv_id"], r["segment"], r["speaker"]): r for r in perspectives.rotate_perspectives(rows).collect()}
    assert set(got) == {(1, s, who) for s in (0, 1) for who in ("ann", "bob", "cat")} | {(2, None, "unknown")}
    ann = got[1, 0, "ann"]
    assert ann["text"] == ("<|system|>\nrules<|end|>\n<|assistant|>\nhi<|end|>\n<|user name=bob|>\nyo<|end|>\n"
                           "<|assistant|>\n<|end|>\n")
    assert [ann["text"][a:b] for a, b in ann["mask"]] == ["hi<|end|>\n", "<|end|>\n"] and ann["n_turns"] == 4
    assert [got[1, 0, "bob"]["text"][a:b] for a, b in got[1, 0, "bob"]["mask"]] == ["yo<|end|>\n"]


def test_long_dialogues_are_whole_for_everyone(spark):
    # Made-up chat turns: two who talk, one who speaks once, and turn 90 used by many rows.
    turns = [(0, "system", "rules"), (1, "eve", "hello"), *((i, ("ann", "bob")[i % 2], f"t{i}") for i in range(2, 200) if i != 90),
             *((90, "ann", f"u{i}") for i in range(150))]
    rows = spark.createDataFrame([(1, *t) for t in turns], "conv_id long, turn long, role string, text string")
    got = sorted(perspectives.rotate_perspectives(rows).collect(), key=lambda r: (r["speaker"], r["segment"], r["part"]))
    for speaker in ("ann", "bob", "eve"):
        own = [r for r in got if r["speaker"] == speaker]
        assert len({(r["segment"], r["part"]) for r in own}) == len(own) > 4
        heading = {"system": "<|system|>", speaker: "<|assistant|>"}
        want = [f"{heading.get(role, f'<|user name={role}|>')}\n{text}" for _, role, text in sorted(turns, key=lambda t: t[0])]
        said = "".join(r["text"][r["context_end"]:] for r in own).split("<|end|>\n")[:-1]
        assert sorted(said) == sorted(want)
        assert [t for t in said if "\nu" not in t] == [t for t in want if "\nu" not in t]
        assert said.index(want[89]) < min(i for i, t in enumerate(said) if "\nu" in t)
        assert sorted(r["text"][a:b] for r in own for a, b in r["mask"]) == sorted(f"{t}<|end|>\n" for _, role, t in turns if role == speaker)
        assert own[0]["context_end"] == 0
        for before, r in zip(own, own[1:]):
            context = r["text"][:r["context_end"]]
            assert context.startswith("<|system|>\nrules<|end|>\n") and context.count("<|end|>") == 1 + perspectives.CONTEXT_TURNS
            assert before["text"].endswith(context.split("<|end|>\n")[-2] + "<|end|>\n")


def test_overused_turn_numbers_are_spread(spark):
    rows = spark.createDataFrame([(1, 0, f"p{i % 7}", f"t{i}") for i in range(500)], "conv_id long, turn long, role string, text string")
    got = perspectives.rotate_perspectives(rows, segment_turns=20)
    assert got.agg(F.max("n_turns")).first()[0] < 60
    assert got.agg(F.sum(F.size("mask"))).first()[0] == 500


def test_resampling_prefers_the_target(spark, data_root):
    tables = f"{data_root}/sf0.01"
    documents, labels = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("documents", "labels"))
    learned = labels.where("quality = 1 AND doc_id % 2 = 0")
    drawn = resampling.resample(documents, learned)
    assert drawn.count() == round(resampling.SHARE * documents.count())
    kept = dict(labels.where("doc_id % 2 = 1").join(drawn.withColumn("kept", F.lit(1)), "doc_id", "left")
                .groupBy("quality").agg(F.avg(F.coalesce("kept", F.lit(0)))).collect())
    assert kept[1] > 0.85 and kept[0] < 0.3


def test_resampling_of_odd_rows(odd_documents):
    assert resampling.resample(odd_documents, odd_documents.where("doc_id > 5"), share=0.5).count() == len(ODD_TEXTS) // 2
    assert resampling.resample(odd_documents, odd_documents.where("doc_id < 0"), share=1.0).count() == len(ODD_TEXTS)
    assert resampling.resample(odd_documents.where("doc_id < 0"), odd_documents).count() == 0


def test_every_target_text_counts(spark):
    documents = spark.range(120_000).selectExpr("id AS doc_id", "concat('w', id % 9, ' x') AS text")
    ids = documents.where("doc_id % 2 = 0").select("doc_id")
    want = resampling.count_models(ids.join(documents, "doc_id"), ids.limit(0))[0]
    for block_bytes in (resampling.TARGET_BLOCK_BYTES, 150_000):
        raw, target = resampling.count_models(documents, ids.union(ids), block_bytes)
        assert raw.sum() == 3 * 120_000 and (target == want).all() and want.sum() == 3 * 60_000


def test_toxicity_on_held_out_labels(spark, data_root):
    rows = (toxicity.scored_documents(spark, f"{data_root}/sf0.1").where("held_out")
            .join(spark.read.parquet(f"{data_root}/sf0.1/labels.parquet"), "doc_id").toPandas())
    assert rows[rows.toxic == 1].predicted.mean() > 0.9
    assert rows[rows.toxic == 0].predicted.mean() < 0.01


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_automaton_finds_all_words_within_the_edits():
    rng = random.Random(4)
    word = lambda n: "".join(rng.choice("abc") for _ in range(n))
    terms = {word(rng.randrange(3, 12)): 1.0 for _ in range(40)}
    automaton = toxicity.LexiconAutomaton(terms)
    for text in [*terms, *(word(rng.randrange(1, 13)) for _ in range(3000))]:
        near = [d for t in terms if (d := edit_distance(t, text)) <= toxicity.allowed_edits(t)]
        found = automaton.match(text)
        assert (found[1] if found else None) == min(near, default=None), text


def test_quoted_words_count_apart():
    # Made-up insult, once as abuse and once as quoted speech.
    automaton = toxicity.LexiconAutomaton({"blockhead": 4.0})
    abuse, quote = (toxicity.text_features(t, automaton) for t in ("You blockhead, go.", 'He read "you blockhead" aloud.'))
    assert abuse[0] > 0 == abuse[2] and quote[0] == 0 < quote[2]
    assert toxicity.text_features("You blokhead", automaton)[1] > 0


def test_toxicity_without_labels(odd_documents, spark):
    nothing = spark.createDataFrame([(1, None), (None, 1), (2, 0)], "doc_id long, toxic int")
    assert toxicity.drop_toxic(odd_documents, nothing).count() == len(ODD_TEXTS)


def test_pipeline_stages_keep_columns_and_clean_documents(spark, data_root):
    tables = f"{data_root}/sf0.001"
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    left, ids = documents, {r["doc_id"] for r in documents.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES:
        left = stage(spark, left, tables)
        kept = {r["doc_id"] for r in left.select("doc_id").collect()}
        assert kept <= ids and len(kept) > 0.8 * len(ids), name
        ids = kept
    assert ids == {r["doc_id"] for r in corpus_pipeline.run(spark, tables).select("doc_id").collect()}


def test_pipeline_stages_take_odd_and_empty_documents(odd_documents, spark, data_root):
    nameless = odd_documents.withColumn("doc_id", F.when(F.col("doc_id") % 3 > 0, F.col("doc_id")))
    for documents in (nameless, odd_documents.where("doc_id < 0")):
        for _, stage in corpus_pipeline.STAGES:
            assert stage(spark, documents, f"{data_root}/sf0.001").count() <= documents.count()


def test_stages_return_columns_named_like_their_own(spark, given_documents, data_root):
    documents, _ = given_documents
    named = ["_features", "toxicity", "_digest", "_length", "_found", "_leaf", "_seed", "_slots", "_packed", "features"]
    for n, name in enumerate(named):
        documents = documents.withColumn(name, F.col("doc_id") * 100 + n)
    labels = spark.read.parquet(f"{data_root}/sf0.001/labels.parquet")
    benchmark = spark.read.parquet(f"{data_root}/sf0.001/benchmark.parquet")
    for kept in (toxicity.drop_toxic(documents, labels), exact_duplicates.drop_duplicates(documents),
                 decontamination.drop_contaminated(documents, benchmark)):
        assert kept.schema == documents.schema
        rows = kept.collect()
        assert rows and all(r[name] == r["doc_id"] * 100 + n for r in rows for n, name in enumerate(named))
