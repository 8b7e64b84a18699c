"""Operators that compare, order, judge or pack documents, against brute force on small made-up rows."""

import itertools
import os
import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from cohortlens.llm import decontamination, ngram_join, packing, sharding, toxicity, url_filter

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def made_up_texts(seed=1):
    """Random texts, edited copies of some, and a passage that many share."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    passage = " ".join(word() for _ in range(40))
    base = [" ".join(word() for _ in range(rng.randint(30, 150))) for _ in range(12)]
    texts = base + [f"{t} {passage}" for t in base]
    for _ in range(80):
        words = rng.choice(base[:3]).split()
        for i in rng.sample(range(len(words)), rng.randint(0, len(words) // 12)):
            words[i] = word()
        texts.append(" ".join(words))
    return texts + [None, "", " \n", "Two words", "two  WORDS", base[5].upper(), "É a b c d e", "é a b c d e"]


def shingles(text):
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "").split()]
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) > 4 else {tuple(words)} if words else set()


def test_near_copies_have_the_components_of_all_pairs(spark):
    texts = made_up_texts()
    rows = [(i, t, "en", "a", 1) for i, t in enumerate(texts)] + [(3, texts[3], "en", "b", 1), (None, texts[4], "en", "a", 1), (None, None, "en", "a", 1)]
    sets = [shingles(r[1]) for r in rows]
    parent = list(range(len(rows)))

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 75 * len(a | b):
                parent[root(i)] = root(j)
    groups = defaultdict(list)
    for i, (doc_id, *_) in enumerate(rows):
        if doc_id is not None:
            groups[root(i)].append(doc_id)
    expected = Counter((r[0], len(s), min(groups.get(root(i), [None]))) for i, (r, s) in enumerate(zip(rows, sets)))
    assert Counter(map(tuple, ngram_join.group_near_copies(spark.createDataFrame(rows, DOCS)).collect())) == expected


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(200, i) for i in range(100, 150)]
    found = dict(map(tuple, ngram_join.connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()))
    assert found == {i: 1 for i in range(1, 41)} | {i: 100 for i in [*range(100, 150), 200]}


def test_benchmark_items_in_documents(spark):
    texts = made_up_texts(2)
    items = [(1, texts[0]), (2, " ".join((texts[1] or "").split()[:30])), (3, None), (4, "two words"), (5, "not there at all in any text"), (2, texts[2])]
    found = decontamination.find_leaks(spark.createDataFrame([(i, t, "", "", 0) for i, t in enumerate(texts)], DOCS),
                                       spark.createDataFrame(items, "item_id bigint, text string"))
    held = [(i, j) for i, t in enumerate(texts) for j, item in items if (s := shingles(item)) and len(s & shingles(t)) >= 0.75 * len(s)]
    assert {(r.doc_id, r.item_id) for r in found.collect()} == set(held)


def test_shards_are_even_and_cover_boxes(spark):
    rng = random.Random(3)
    rows = [(i, "é" * rng.randint(0, 400), rng.choice(["de", "en", "fr", None]), f"s{rng.randint(0, 15)}", 1) for i in range(2400)] + [(7, None, None, None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    found = sharding.hilbert_shards(docs, 24).collect()
    size = lambda t: 8 + len((t or "").encode())
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in found) == Counter((i, size(t), zlib.crc32((t or "").encode())) for i, t, *_ in rows)
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(24)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    languages = defaultdict(set)
    for r in found:
        languages[r.shard].add(rows[r.doc_id][2])
    assert sum(map(len, languages.values())) < 24 * 3


def test_hilbert_neighbours_touch():
    cells = {sharding.hilbert_index([x, y, z], 3): (x, y, z) for x in range(8) for y in range(8) for z in range(8)}
    assert sorted(cells) == list(range(512))
    assert all(sum(abs(a - b) for a, b in zip(cells[i], cells[i + 1])) == 1 for i in range(511))


def test_toxicity_on_unseen_texts(spark):
    rng = random.Random(4)
    words = ["river", "music", "window", "paper", "green", "train", "table", "cloud"]
    text = lambda bad: " ".join(rng.choices(words, k=60) + ["you worthless trash", "pathetic idiot"] * bad)
    rows = [(i, text(i % 4 == 0), "", "", 0) for i in range(600)] + [(900, None, "", "", 0), (901, "", "", "", 0)]
    docs = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(300)] + [(None, 1, 1), (5, None, None)], "doc_id bigint, quality int, toxic int")
    scores = {r.doc_id: r["_toxicity"] for r in toxicity.fit_toxicity(docs, labels).add_scores(docs).collect()}
    assert all((scores[i] >= toxicity.THRESHOLD) == (i % 4 == 0) for i in range(300, 600))
    assert scores[900] < 0.5 and scores[901] < 0.5
    one_class = toxicity.fit_toxicity(docs, labels.where("toxic = 0")).add_scores(docs)
    assert {r["_toxicity"] for r in one_class.collect()} == {0.0}


def test_packing_keeps_every_token(spark):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    rng = random.Random(5)
    texts = [" ".join(rng.choices(["water", "Häuser", "x1,y", "été", "\n\n"], k=rng.randint(0, 900))) for _ in range(60)] + [None, "", "word " * 9000]
    found = packing.pack_documents(spark.createDataFrame([(i, t, "", "", 0) for i, t in enumerate(texts)], DOCS), vocabulary).collect()
    tokenizer, pieces = Tokenizer.from_file(vocabulary), {(r.doc_id, r.piece): r for r in found}
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for number, start in enumerate(range(0, len(ids), 4096)):
            held, r = ids[start:start + 4096], pieces.pop((i, number))
            assert (r.start, r.length, r.ids_crc32) == (start, len(held), zlib.crc32(b"".join(x.to_bytes(4, "little") for x in held)))
    assert not pieces
    sequences = defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
    for held in sequences.values():
        ends = [0]
        for offset, length in sorted(held):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 4096
    assert len(sequences) <= -(-sum(r.length for r in found) // 4096) + 1


def test_fillings_leave_the_least_room():
    """Against every combination of small sets of sizes."""
    draw = random.Random(2)
    for _ in range(300):
        sizes = [draw.randint(1, 30) for _ in range(draw.randint(1, 8))]
        counts, room = Counter(sizes), draw.randint(1, 70)
        distinct = sorted(counts)
        sums = dict(zip(distinct, packing.reachable_sums(distinct, counts, room)))
        found = packing.best_filling(distinct, counts, room, sums)
        fullest = max(s for k in range(len(sizes) + 1) for s in map(sum, itertools.combinations(sizes, k)) if s <= room)
        assert sum(found) == fullest and not Counter(found) - counts


def test_mid_sized_pieces_waste_little_room():
    draw = random.Random(1)
    lengths = [draw.randint(501, 1000) for _ in range(8192)]
    packed = packing.pack(lengths)
    assert sorted(i for s in packed for i in s) == list(range(8192)) and max(sum(lengths[i] for i in s) for s in packed) <= 4096
    assert len(packed) <= 1.015 * -(-sum(lengths) // 4096)


def test_url_rules(spark):
    urls = ["https://a.example.org/en/12?x", "http://EXAMPLE.org/es/1", "x://badexample.org/es/", "http://shop.com/de/a", "http://shop.com/fr/",
            "http://shop.net/de/a#b", None, "no scheme", "http://com"]
    found = {r.page_id: r for r in url_filter.filter_urls(spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string"), url_filter.LISTED).collect()}
    assert [found[i].rule for i in range(9)] == ["example.org/en/1", "example.org/es/", "org/", "com/de/", "com/fr/", None, None, None, None]
    assert [found[i].verdict for i in range(5)] == ["block", "block", "allow", "block", "allow"]
    assert (found[1].host, found[1].path) == ("example.org", "/es/1") and (found[6].host, found[7].path, found[8].path) == ("", "", "")


def test_mined_url_rules_match_labelled_urls(spark):
    judged = [(f"http://site{i}.net/{'spam' if i % 2 else 'news'}/{i}", "block" if i % 2 else "allow") for i in range(200)]
    pages = spark.createDataFrame([(1, "http://new.net/spam/7"), (2, "http://new.net/news/7")], "page_id bigint, url string")
    found = url_filter.filter_urls(pages, [], spark.createDataFrame(judged, "url string, verdict string"))
    assert {r.page_id: r.verdict for r in found.collect()} == {1: "block", 2: "allow"}


@pytest.mark.parametrize("bad, good", [
    ("shop/casino/bonus/{}?ref=a&page=2", "shop/garden/bonus/{}?ref=a&page=2"), ("a/free-pills-{}.html", "a/free-maps-{}.html"),
    ("item?id={}&promo=pills", "item?id={}&promo=books"), ("item?x=1&buy={}", "item?x=1&see={}")])
def test_mined_url_rules_see_every_part(spark, bad, good):
    judged = [(f"http://site{i % 7}.net/{(bad if i % 2 else good).format(i)}", "block" if i % 2 else "allow") for i in range(400)]
    pages = spark.createDataFrame([(1, "https://new.org/" + bad.format(7)), (2, "https://new.org/" + good.format(7)), (3, None)], "page_id bigint, url string")
    found = url_filter.filter_urls(pages, [], spark.createDataFrame(judged, "url string, verdict string"))
    assert {r.page_id: r.verdict for r in found.collect()} == {1: "block", 2: "allow", 3: "allow"}


def test_mined_rules_have_the_counts_of_all_combinations(spark):
    draw = random.Random(9)
    rows = [([t for t in "abcde" if draw.random() < 0.5] + ["x", "y"], draw.choice(["allow", "block", "block"])) for _ in range(120)]
    found = url_filter.mine_rules(spark.createDataFrame(rows, "tokens array<string>, verdict string"), 0.05, 0.7).collect()
    assert found
    for r in found:
        fits = [v for tokens, v in rows if set(r.tokens) <= set(tokens)]
        assert r.confidence == pytest.approx(fits.count(r.verdict) / len(fits)) and r.confidence >= 0.7
        assert "y" not in r.tokens and r.key in r.tokens


@pytest.mark.parametrize("work", [
    ngram_join.group_near_copies, sharding.hilbert_shards, lambda d: decontamination.find_leaks(d, d.withColumnRenamed("doc_id", "item_id")),
    lambda d: packing.pack_documents(d, os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)),
    lambda d: url_filter.filter_urls(d.select(F.col("doc_id").alias("page_id"), F.col("text").alias("url")), url_filter.LISTED)])
def test_no_rows(spark, work):
    assert not work(spark.createDataFrame([], DOCS)).collect()


def test_pipeline_stages(spark, odd_dir):
    docs = spark.read.parquet(os.path.join(odd_dir, "documents.parquet"))
    # Columns named like those that the stages add for themselves.
    docs = docs.withColumns({"_id": F.lit(1), "text_hash": F.lit("x"), "spans": F.lit("y"), "_text": F.col("lang")})
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:4]:
        kept = stage(spark, docs, odd_dir)
        assert kept.columns == docs.columns and 0.8 * before < kept.count() <= before, name
    again = corpus_pipeline.drop_near_copies(spark, docs, odd_dir)
    groups = ngram_join.group_near_copies(again).where("doc_id is not null and n_shingles > 0")
    assert groups.count() == groups.select("component_id").distinct().count()


def test_rows_are_dropped_for_their_own_text(spark, tmp_path):
    item = "one two three four five six seven eight nine ten"
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.createDataFrame([(7, f"start {item} end"), (7, "clean"), (None, f"{item} more"), (None, "clean too"), (8, None)], "doc_id bigint, text string")
    kept = corpus_pipeline.drop_leaked(spark, docs, str(tmp_path)).collect()
    assert {tuple(r) for r in kept} == {(7, "clean"), (None, "clean too"), (8, None)}
    leaks = decontamination.find_leaks(docs, spark.read.parquet(str(tmp_path / "benchmark.parquet")))
    assert {(r.doc_id, r.item_id, r.n_found) for r in leaks.collect()} == {(7, 1, 6), (None, 1, 6)}


def test_whole_pipeline(spark, sf_small):
    """Every token of the kept documents has a place in a sequence, and toxic documents are gone."""
    found = corpus_pipeline.run(spark, sf_small)
    held = defaultdict(list)
    for r in found.collect():
        held[r.sequence_id].append((r.offset, r.length))
    for places in held.values():
        ends = 0
        for offset, length in sorted(places):
            assert offset == ends
            ends += length
        assert ends <= packing.SEQUENCE_TOKENS
    docs = spark.read.parquet(os.path.join(sf_small, "documents.parquet"))
    kept = {r.doc_id for r in found.select("doc_id").distinct().collect()}
    clean = {r.doc_id for r in corpus_pipeline.drop_toxic(spark, docs, sf_small).select("doc_id").collect()}
    assert kept <= clean and len(kept) > 0.7 * docs.count()
