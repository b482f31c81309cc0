"""The filter audit against applying all filters in all orders, one by one."""

import re
from collections import Counter, defaultdict
from itertools import permutations

from tests.llm.reference import ODD_TEXTS
from ugraph.llm import filter_audit


def plain_audit(documents, labels):
    """``documents`` as ``(doc_id, text, lang)``, ``labels`` as ``{doc_id: (quality, toxic)}``."""
    fails, least = [], {}
    for i, text, _ in documents:
        least[text or ""] = min(least.get(text or "", i), i)
    for i, text, lang in documents:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
                  "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                  "E": least[text] < i}
        fails.append((i, lang or "", {f for f, failed_it in failed.items() if failed_it}))
    rows, shapley = {}, Counter()
    for order in map("".join, permutations("ABCDE")):
        left = defaultdict(list)
        for i, part, failed in fails:
            left[part].append((i, failed))
        for part, all_rows in left.items():
            kept = all_rows
            for step, f in enumerate(order, 1):
                gone, kept = [r for r in kept if f in r[1]], [r for r in kept if f not in r[1]]
                shapley[part, f] += len(gone)
                rows[part, order, step] = [
                    len(kept), len(gone), sum(f in failed for _, failed in all_rows) - len(gone),
                    sum(failed == {f} for _, failed in all_rows), sum(labels.get(i, (0, 0))[0] == 1 for i, _ in gone),
                    sum(labels.get(i, (0, 0))[1] == 1 for i, _ in gone)]
    return {(part, order, step): (*v, shapley[part, order[step - 1]]) for (part, order, step), v in rows.items()}


def audited(df):
    rows = df.collect()
    result = {(r["part"], r["filter_order"], r["step"]): (
        r["kept"], r["removed"], r["redundant"], r["unique_fails"], r["good_lost"], r["toxic_lost"], r["shapley"]) for r in rows}
    assert len(result) == len(rows)
    return result


def test_audit_matches_filters_applied_one_by_one(spark):
    long = " ".join(f"w{i}" for i in range(120))
    texts = ODD_TEXTS + [long, long, long + " #", long + " w1" * 40, "AB " + long.upper(), long + " #", "a", "", None]
    documents = [(1000 - i, t, [None, "en", "", "de"][i % 4]) for i, t in enumerate(texts)]
    labels = {1000 - i: (i % 2, i % 3 % 2) for i in range(0, len(texts), 2)}
    given = spark.createDataFrame([(*d, 1, "x") for d in documents], "doc_id long, text string, lang string, n int, mask string")
    marks = spark.createDataFrame([(i, q, t) for i, (q, t) in labels.items()] + [(None, 1, 1)], "doc_id long, quality int, toxic int")
    assert audited(filter_audit.audit_filters(given.repartition(3), marks)) == plain_audit(documents, labels)


def test_audit_of_given_documents(spark, given_documents, data_root):
    documents, _ = given_documents
    marks = spark.read.parquet(f"{data_root}/sf0.001/labels.parquet")
    rows = [(r["doc_id"], r["text"], r["lang"]) for r in documents.collect()]
    labels = {r["doc_id"]: (r["quality"], r["toxic"]) for r in marks.collect()}
    assert audited(filter_audit.audit_filters(documents, marks)) == plain_audit(rows, labels)


def test_rows_without_ids_and_no_rows(spark):
    schema, marks = "doc_id long, text string, lang string", spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(spark.createDataFrame([], schema), marks).collect() == []
    rows = [(None, "a", "en"), (None, "a", "en"), (3, "a", "en"), (3, "a", "en"), (4, "a", "en")]
    got = audited(filter_audit.audit_filters(spark.createDataFrame(rows, schema), marks))
    assert got["en", "EABCD", 1][:2] == (4, 1)
