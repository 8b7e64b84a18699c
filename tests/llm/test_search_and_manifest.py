"""Ranked search, the dataset manifest and the quality model, against plain Python over rows made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.llm import lexical_search, manifest, quality

TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return Counter(TERMS.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")))


def ranked(docs, item, best=10):
    """Every document scored one by one."""
    counts = [(i, terms(t)) for i, t in docs]
    with_terms = sum(1 for _, c in counts if c)
    total = sum(sum(c.values()) for _, c in counts)
    scored = []
    for doc_id, count in counts:
        length = 25 + 75 * sum(count.values()) * with_terms // max(1, total)
        score = sum(times * math.floor(1000 * math.log((2 * with_terms + 2) / (2 * sum(t in c for _, c in counts) + 1)))
                    * (10 ** 9 * count[t] // (1000 * count[t] + 8 * length)) for t, times in terms(item).items() if t in count)
        if score > 0:
            scored.append((-score, (doc_id is not None, doc_id or 0), doc_id))
    return [(rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scored)[:best], 1)]


def test_search_equals_scoring_every_document(spark, monkeypatch):
    draw = random.Random(3)
    words = [f"w{i}" for i in range(40)] + ["Été", "ÉTÉ", "x-1", "a_b"]
    text = lambda n: " ".join(draw.choices(words, [1 / (i + 1) for i in range(len(words))], k=n))
    docs = [(i, text(draw.randint(1, 60))) for i in range(150)] + [(None, "w3 w4 w5"), (500, None), (501, ""), (502, "?!"), (503, "w7 " * 5000)]
    docs += [(i, docs[7][1]) for i in (7, 600, 601)]
    items = [(1, text(12)), (2, "w1 W1 w1 Été"), (3, "nowhere"), (4, None), (5, ""), (1, text(5)), (6, "w7"), (6, "w7")]
    monkeypatch.setattr(lexical_search, "SHARD_POSTINGS", 400)
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", 8)
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id bigint, text string, term string, row int")
    found = lexical_search.search_documents(table, spark.createDataFrame(items, "item_id bigint, text string")).collect()
    want = [(i, *row) for i, t in set(items) for row in ranked(docs, t)]
    assert Counter(map(tuple, found)) == Counter(want)


def test_search_resolves_ties_at_the_last_place():
    draw = np.random.default_rng(5)
    for _ in range(200):
        n, lists, total = 40, [], np.zeros(40, int)
        for _ in range(draw.integers(1, 6)):
            held = draw.permutation(n)[:draw.integers(1, n)]
            gains = np.sort(draw.integers(0, 4, len(held)))[::-1]
            lists.append((held, gains))
            total[held] += gains
        want = [i for i in sorted(range(n), key=lambda i: (-total[i], i)) if total[i] > 0][:7]
        held, scores = lexical_search.best_documents(lists, n, best=7, read=2)
        assert held.tolist() == want and scores.tolist() == total[want].tolist()


def test_search_without_documents(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id bigint, text string")
    assert not lexical_search.search_documents(none, items).collect()
    assert not lexical_search.search_documents(items.withColumnRenamed("item_id", "doc_id"), none.withColumnRenamed("doc_id", "item_id")).collect()


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """Root and each leaf's siblings, by merging neighbours level by level."""
    siblings, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i in range(0, len(nodes) - 1, 2):
            for side in (0, 1):
                for m in members[i + side]:
                    siblings[m].append(nodes[i + 1 - side])
        nodes, members = [digest(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)], [sum(members[i:i + 2], []) for i in range(0, len(members), 2)]
    return nodes[0], siblings


@pytest.mark.parametrize("levels", [1, 2, 12])
def test_manifest_equals_merging_level_by_level(spark, levels):
    rows = [(i, lang, digest(lang or "-", str(i)), "x", i * 10 ** 16) for lang, n in (("en", 21), (None, 5), ("", 1), ("é", 8), ("z", 2)) for i in range(n)]
    rows += [(None, "en", digest("none"), "x", None), rows[3], rows[3]]
    found = manifest.build_manifest(spark.createDataFrame(rows, "doc_id bigint, lang string, leaf string, tree string, position bigint"), levels)
    assert found.columns == ["doc_id", "lang", "leaf", "tree", "position", "subroot", "root", "proof"]
    langs = sorted({r[1] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    leaves = {x: sorted((r[0] is not None, r[0] or 0, r[2], r[4]) for r in rows if r[1] == x) for x in langs}
    below = {x: tree([leaf for _, _, leaf, _ in leaves[x]]) for x in langs}
    root, above = tree([below[x][0] for x in langs])
    want = Counter((i if known else None, x, leaf, other, below[x][0], root, "".join(own + above[n]))
                   for n, x in enumerate(langs) for (known, i, leaf, other), own in zip(leaves[x], below[x][1]))
    checked = found.withColumns({"text": manifest.proof_text(F.col("proof")), "folded": manifest.folded_root(F.col("leaf"), F.col("proof"))}).collect()
    assert Counter((r.doc_id, r.lang, r.leaf, r.position, r.subroot, r.root, r.text) for r in checked) == want
    assert all(r.folded == root for r in checked)


def test_manifest_of_one_row_and_of_none(spark):
    rows = spark.createDataFrame([(1, None, "ab")], "doc_id bigint, lang string, leaf string")
    assert [tuple(r) for r in manifest.build_manifest(rows).collect()] == [(1, None, "ab", "ab", "ab", [])]
    assert not manifest.build_manifest(rows.where("false")).collect()


def test_changed_rows_fail_their_proof(spark, odd_dir):
    for r in manifest.document_manifest(spark, odd_dir).join(spark.read.parquet(odd_dir + "/documents.parquet").groupBy("doc_id").agg(
            F.count("n_chars").alias("known"), F.count(F.lit(1)).alias("rows")).where("known = rows or known = 0"), "doc_id").collect():
        assert r.verified == (not r.known or zlib.crc32(str(r.doc_id).encode()) % 7 != 0)


def labelled_rows():
    """Plain sentences, half of them followed by shouting or repetition, which spoils a document."""
    draw = random.Random(1)
    words = ["lake", "winter", "over", "some", "path", "garden", "early", "train", "quiet", "window"]
    for i in range(600):
        text = " ".join(draw.choices(words, k=draw.randint(40, 400)))
        bad = i % 2
        junk = [" ".join(draw.choices(words, k=60)).upper() + "!!", " | ".join(draw.choices(words, k=60)), "garden " * 90][i % 3]
        yield i, text + (" " + junk if bad else ""), 1 - bad


def test_quality_learns_from_document_labels(spark):
    rows = list(labelled_rows())
    schema = "doc_id bigint, text string, quality int"
    model = quality.fit_quality(spark.createDataFrame(rows[:400], schema).drop("quality"), spark.createDataFrame(rows, schema).drop("text"))
    odd = [(1000, None), (1001, ""), (1002, "x"), (None, "garden " * 200_000), (1003, rows[401][1]), (1003, rows[401][1])]
    table = spark.createDataFrame([(i, t, 0) for i, t in [r[:2] for r in rows[400:]] + odd], "doc_id bigint, text string, score int")
    found = quality.add_quality(table, model).collect()
    assert len(found) == 206 and all(0 <= r.score <= 1 for r in found)
    right = [(r.score > 0.5) == (r.doc_id % 2 == 0) for r in found if r.doc_id in range(400, 600)]
    assert sum(right) > 0.95 * len(right)


def test_quality_slopes_are_those_of_the_loss():
    rows = list(labelled_rows())[:12]
    labels, (x, counts) = np.array([r[2] for r in rows], "float64"), quality.encode_passages([r[1].encode() for r in rows])
    draw = np.random.default_rng(2)
    model = quality.QualityModel({k: draw.normal(0, 0.5, s) for k, s in {
        "encode": (quality.WIDTH, 5), "encode_0": (5,), "content": (5, 3), "gate": (5, 3), "attend": (3,), "judge": (5,), "judge_0": ()}.items()}, 0)

    def loss():
        p = model.forward(x, counts)["score"]
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    for name, slopes in quality.gradients(model, x.astype("float64"), counts, labels).items():
        at = np.unravel_index(np.abs(slopes).argmax(), np.shape(slopes))
        kept, ends = model.weights[name].copy(), []
        for change in (1e-5, -1e-5):
            model.weights[name] = kept.copy()
            model.weights[name][at] += change
            ends.append(loss())
        model.weights[name] = kept
        assert np.isclose((ends[0] - ends[1]) / 2e-5, slopes[at], rtol=1e-3)


def test_quality_with_one_class_or_no_labels(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(1, 0), (2, 1), (None, 1), (3, None)], "doc_id bigint, quality int")
    for rows, score in ((labels, 0.0), (labels.where("false"), 1.0)):
        assert {r.score for r in quality.add_quality(docs, quality.fit_quality(docs, rows)).collect()} == {score}
    assert not quality.add_quality(docs.where("false"), quality.fit_quality(docs.where("false"), labels)).collect()
