"""Operators on single texts, held against plain versions, the tokenizer libraries and exact round trips."""

import hashlib
import os
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from tests.llm.reference import ODD_TEXTS, certain_spans, license_names
from ugraph.llm import byte_bpe, licenses, personal_data, token_planes


def both(odd_documents, given_documents):
    yield odd_documents, list(enumerate(ODD_TEXTS))
    yield given_documents


def test_license_names_match_plain_search(odd_documents, given_documents):
    for documents, rows in both(odd_documents, given_documents):
        got = {r["doc_id"]: r for r in licenses.find_licenses(documents).collect()}
        for i, text in rows:
            r = got[i]
            assert (r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"]) == license_names(text)
            assert set(filter(None, r["base_labels"].split(","))) <= set(r["labels"].split(","))


def test_license_notices_allow_errors():
    # Notices with typing errors made up for the test.
    search = licenses.NoticeSearch((*licenses.NAMES, *licenses.WORDINGS))
    row = licenses.scan_text(b"x Licensd under the Apahce License, Version 2.0.", search, len(licenses.NAMES))
    assert row[1] == 0 and row[4] == "" and row[5] == "apache"
    span = next(s for s in row[7] if s["errors"])
    assert (span["label"], span["first_word"], span["end_word"]) == ("apache", 1, 9) and 0 < row[6] <= 1
    assert licenses.scan_text(b"licensed under a different agreement", search, 3)[5] == ""


def test_adjacent_license_notices_are_all_found():
    # A notice with a typing error, made up for the test, right before a clean copy.
    search = licenses.NoticeSearch(licenses.WORDINGS)
    text = b"Licensd under the Apache License, Version 2.0. Licensed under the Apache License, Version 2.0."
    spans = licenses.scan_text(text, search, 0)[7]
    assert [(s["first_word"], s["end_word"], s["errors"]) for s in spans if s["label"] == "apache"] == [(0, 8, 1), (8, 16, 0)]


def test_license_pieces_outnumber_errors():
    for notice in licenses.WORDINGS:
        cut = licenses.pieces(notice)
        assert len(cut) == notice.errors + 1 and "".join(p for _, p in cut) == notice.phrase and all(p for _, p in cut)


def test_certain_personal_data_matches_plain_patterns(odd_documents, given_documents):
    for documents, rows in both(odd_documents, given_documents):
        got = {r["doc_id"]: r for r in personal_data.find_personal_data(documents).collect()}
        for i, text in rows:
            want = certain_spans(text)
            assert got[i]["base_sha256"] == hashlib.sha256(",".join(want).encode()).hexdigest()
            assert set(want) <= set(got[i]["spans"].split(",")) | {""}
            assert [got[i][f"n_{k}"] for k in personal_data.KINDS] == [
                sum(s.startswith(k) for s in want) for k in personal_data.KINDS]


def test_spelled_addresses_are_candidates_in_every_form():
    # Made-up addresses.
    for at in (" at ", "(at)", " (at) ", "[at]", " [at] "):
        for dot in (" dot ", "(dot)", " (dot) ", "[dot]", " [dot] "):
            address = f"jane{at}example{dot}com"
            assert personal_data.find_possible(f"<{address}>", []) == [(1, 1 + len(address), "email")]


def test_votes_tell_reliable_labelers():
    # Three made-up labelers. With fewer than three informative ones, reliabilities could not be told apart.
    rng = np.random.default_rng(1)
    real = rng.random(4000) < 0.4
    votes = np.column_stack([np.where(rng.random(4000) < right, real, ~real) for right in (0.95, 0.9, 0.75)]).astype(int)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    truth, rates = personal_data.estimate_truth(patterns, counts.astype(float))
    assert rates[0][1, 1] > 0.85 and rates[1][1, 1] > 0.8 and 0.7 < rates[2][1, 1] < 0.8
    found = truth[[next(i for i, p in enumerate(patterns) if (p == v).all()) for v in votes]] > 0.5
    assert (found == real).mean() > 0.9


@pytest.fixture(scope="module")
def library_encoding():
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, byte_bpe.RANKS_FILE), "rb") as file:
        codec = byte_bpe.Codec(file.read())
    return codec, codec.encoding


def test_tree_encoding_equals_whole_encoding(odd_documents, given_documents, library_encoding):
    _, encoding = library_encoding
    assert isinstance(encoding, tiktoken.Encoding)
    for documents, rows in both(odd_documents, given_documents):
        got = {r["doc_id"]: r for r in byte_bpe.round_trips(documents).collect()}
        for i, text in rows:
            ids = encoding.encode_ordinary(text or "")
            assert got[i]["n_tokens"] == len(ids)
            assert got[i]["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
            assert got[i]["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()


def test_joins_at_every_boundary(library_encoding):
    codec, encoding = library_encoding
    text = "It's  a\n\n test's  1234 ...  ß漢字 end \n x" + " " * 40 + "y" * 70
    part = lambda t: byte_bpe.Encoded(t, encoding.encode_ordinary(t))
    for cut in range(len(text) + 1):
        joined = codec.join(part(text[:cut]), part(text[cut:]))
        assert joined == part(text), cut


def test_encoded_documents_keep_other_columns(odd_documents):
    got = byte_bpe.encode_documents(odd_documents)
    assert got.columns == ["doc_id", "lang", "source", "n_chars", "score", "keep_id", "token_ids", "n_tokens"]
    assert all(len(r["token_ids"]) == r["n_tokens"] and r["score"] == 1.5 for r in got.collect())


def test_planes_round_trip(spark, odd_documents, given_documents, scratch):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_planes.TOKENIZER_FILE))
    tokenizer.encode_special_tokens = True
    for n, (documents, rows) in enumerate(both(odd_documents, given_documents)):
        token_planes.write_planes(documents, f"{scratch}/{n}")
        ids = {r["doc_id"]: r for r in token_planes.read_planes(spark, f"{scratch}/{n}").collect()}
        sums = {r["doc_id"]: r for r in token_planes.read_checksums(spark, f"{scratch}/{n}").collect()}
        start = 0
        for i, text in sorted(rows):
            want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, token_planes.END_ID]
            assert ids[i]["token_ids"] == want, (i, (text or "")[:50])
            assert (sums[i]["start"], sums[i]["n_tokens"]) == (start, len(want)) == (ids[i]["start"], ids[i]["n_tokens"])
            assert sums[i]["ids_crc32"] == zlib.crc32(np.array(want, "<u4").tobytes())
            start += len(want)


def test_plane_blocks_of_any_size():
    for n in (0, 1, 7, 8, token_planes.BLOCK_IDS, token_planes.BLOCK_IDS + 3):
        ids = np.random.default_rng(n).integers(0, 1 << 17, n).astype(np.uint32)
        assert (token_planes.unpack_chunk(n, *token_planes.pack_chunk(ids)) == ids).all()


def test_empty_tables(odd_documents, spark, scratch):
    none = odd_documents.where("doc_id < 0")
    for operator in (licenses.find_licenses, personal_data.find_personal_data, byte_bpe.round_trips,
                     byte_bpe.encode_documents):
        assert operator(none).count() == 0
    token_planes.write_planes(none, f"{scratch}/none")
    assert token_planes.read_planes(spark, f"{scratch}/none").count() == 0


def test_possible_spans_keep_clear_of_certain_ones():
    # Made-up numbers: some stand inside a longer certain one.
    text = "call 415 555 0100 or +1 415 555 0101, 4111 1111 1111 1111 212.555.0102 a@b.co (312) 555-0103 " * 40
    certain = personal_data.find_certain(text)
    every = personal_data.find_possible(text, [])
    apart = [s for s in every if not any(a < s[1] and s[0] < b for a, b, _ in certain)]
    assert personal_data.find_possible(text, certain) == apart and 0 < len(apart) < len(every)
