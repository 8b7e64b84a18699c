"""Extraction, fingerprints, licenses and personal data, against values worked out in plain Python.

All texts, addresses and numbers here are made up for the tests.
"""

import hashlib
import random
import re

import pytest

from cohortlens.llm import fingerprints, html_extraction, license_scan, privacy

DOCS = "doc_id bigint, text string, lang string, source string, label string"


def documents(spark, texts):
    """Rows with ids from 0, an unrelated extra column, and a repeat of the first row."""
    rows = [(i, t, None, None, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[:1], DOCS)


def test_main_text_leaves_the_frame_out(spark):
    page = ("<html><head><title>T</title><script>var a='<p>';</script></head><body><nav><a href='/'>Home</a></nav>"
            "<div class='sidebar'>Side</div><article><h1>A &amp; B</h1><p>One\n  two <b>three</b>.<p>Four<br>five.</article>"
            "<div id='comments'><p>Nice!</p></div><footer>&copy; me</footer></body></html>")
    rows = [(1, "http://a.example/1", page), (1, "http://a.example/1", page), (2, None, page), (3, "http://a.example/3", None),
            (4, "", ""), (5, "http://b.example/", "plain words")]
    found = html_extraction.extract_main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    texts = sorted((r.page_id, r.text, r.n_chars) for r in found)
    article = "A & B\nOne two three.\nFour five."
    assert texts == [(1, article, len(article)), (1, article, len(article)), (2, article, len(article)), (3, "", 0), (4, "", 0), (5, "plain words", 11)]


@pytest.mark.parametrize("start", ["<html><head><title>T</title><body>", "<!doctype html><title>T</title><meta charset=utf-8>", "<head><link rel=x>", ""])
def test_pages_without_optional_tags_keep_their_article(start):
    page = start + "<h1>Long walks</h1><p>One two three four five six seven.<div>Short.</div><p>Eight nine ten eleven twelve."
    assert html_extraction.main_text(page)[0] == "Long walks\nOne two three four five six seven.\nShort.\nEight nine ten eleven twelve."


@pytest.mark.parametrize("start, end", [
    ("<form action=/all>", "</form>"), ("<div class='content-sidebar-wrap'>", "</div>"), ("<div id='content' class='with-sidebar'>", "</div>"),
    ("<div class='page no-sidebar'>", "</div>"), ("<div class='social-science'><article>", "</article></div>"), ("<div>", "</div>")])
def test_names_that_only_sound_like_a_frame_keep_the_article(start, end):
    article = "<header class='entry-header'><h1>Long walks</h1></header><p>One two three four five six seven.<p>Eight nine ten eleven twelve."
    around = ("<nav><a href=/>Home</a> and more</nav>", "<div class='widget-area'>Popular words</div><form>Sign up now <input name=mail></form><div class=post-comments>" + "I like it. " * 40 + "</div>")
    page = f"<body>{around[0]}{start}{article}{end}{around[1]}"
    assert html_extraction.main_text(page)[0] == "Long walks\nOne two three four five six seven.\nEight nine ten eleven twelve."


def test_depth_does_not_cut_an_article():
    page = "<body><article>" + "".join(f"<div>Part {i} of the text." for i in range(200))
    assert html_extraction.main_text(page, "html>body>article")[0].split("\n") == [f"Part {i} of the text." for i in range(200)]


def test_no_pages(spark):
    assert not html_extraction.extract_main_text(spark.createDataFrame([], "page_id bigint, url string, html string")).collect()


def test_fingerprints_compare_each_text_with_the_next(spark):
    long = " ".join(f"word{i * i}" for i in range(3000))
    texts = [long, "start " + long, None, "", "é" * 7, long]
    rows = [(i, t) for i, t in enumerate(texts)]
    found = sorted(fingerprints.compare_with_next(spark.createDataFrame(rows, "doc_id bigint, text string")).collect())
    assert [r.doc_id for r in found] == list(range(6))
    for i, r in enumerate(found):
        text, after = texts[i] or "", texts[(i + 1) % 6] or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
    assert found[0].fingerprint == found[5].fingerprint and found[5].near_next == 1
    assert found[0].near_next > 0.9 > 0.1 > found[4].near_next


def test_license_places(spark):
    texts = ["Under the MIT License, or the GNU General-Public\nLicense.", "Licensed under the Apache License 2.0", "mit licenses", None, "",
             "SPDX-License-Identifier: BSD-3-Clause", "license"]
    found = {r.doc_id: r for r in license_scan.scan_licenses(documents(spark, texts)).collect()}
    r = found[0]
    assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == (10, 2, 2, 7, "gpl,mit")
    assert found[1].labels == "apache" and found[1].score > 0.9
    assert (found[2].n_base, found[2].first_word, found[2].base_labels) == (0, None, "")
    assert all((found[i].n_words, found[i].labels, found[i].score) == (0, "", 0.0) for i in (3, 4))
    assert found[5].labels == "bsd" and found[5].n_base == 0


def test_license_names_in_other_languages(spark):
    expected = {
        "Ce projet est sous licence MIT.": "mit", "Bajo la licencia Apache 2.0": "apache", "Steht unter der MIT-Lizenz": "mit", "unter MIT Lizenz": "mit",
        "Software mit Lizenz": "", "die BSD-Lizenz": "bsd", "la Licence publique g\u00e9n\u00e9rale GNU": "gpl", "licencia p\u00fablica de Mozilla": "mpl",
        "Creative Commons Atribuci\u00f3n-NoComercial": "cc-by-nc", "Creative Commons Namensnennung 4.0": "cc-by", "WTFPL": "wtfpl",
        "the PostgreSQL License": "postgresql", "OpenSSL license": "openssl", "Elastic License 2.0": "elastic", "Business Source License 1.1": "busl"}
    found = {r.doc_id: r.labels for r in license_scan.scan_licenses(documents(spark, list(expected))).collect()}
    assert [found[i] for i in sorted(found)] == list(expected.values())


@pytest.mark.parametrize("with_end", ["", " and more"])
def test_short_license_names_and_license_texts(spark, with_end):
    expected = {
        "Licensed under CC BY-NC 4.0.": "cc-by-nc", "Text: CC-BY": "cc-by", "(cc by-sa 3.0)": "cc-by-sa", "It is GPLv3": "gpl", "GNU LGPL v2.1": "lgpl",
        "Code: Apache 2.0": "apache", "Released under MIT": "mit", "published under Creative\nCommons Attribution": "cc-by", "the MIT licence": "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy": "mit", "BSD 3-Clause": "bsd",
        "Redistribution and use in source and\nbinary forms, with or without modification": "bsd",
        "see https://creativecommons.org/licenses/by-nc-sa/4.0/": "cc-by-nc",
        "served by Apache 2.4.1": "", "Apache 2.0.52": "", "ein Haus mit Garten": "", "occupied by them": ""}
    found = {r.doc_id: r.labels for r in license_scan.scan_licenses(documents(spark, [t + with_end for t in expected])).collect()}
    assert {t: found[i] for i, t in enumerate(expected)} == expected


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def is_valid(kind, hit):
    digits = [int(c) for c in re.sub("[^0-9]", "", hit)]
    if kind == "ip":
        return all(int(part) <= 255 for part in hit.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def test_personal_data_spans(spark):
    texts = ["Mail é.a.b+c@x-y.example.org_d@e.fr now", "1.2.3.4.5.6.7.8 and 256.1.1.1 and 010.0.0.1", "4111 1111-1111 1111 or 4111 1111 1111 1112",
             "call +49 (30) 1234-5678. or +1 2", None, "", "9" * 30000 + " a" + ".b" * 30000, "x" * 20000 + "@", "a@b" + ".c" * 20000]
    found = privacy.find_personal_data(documents(spark, texts)).collect()
    assert len(found) == len(texts) + 1
    for r in found:
        expected = [(k, m.start(), m.end()) for k, p in PATTERNS.items() for m in re.finditer(p, texts[r.doc_id] or "") if is_valid(k, m[0])]
        assert [tuple(s) for s in r["_spans"]] == expected


def test_terms_that_reveal_an_address_are_removed(spark):
    around = ["monday", "budget", "garden", "winter", "printer", "holiday"]
    texts = [f"{w} Zebulon wrote from zeb@corp.example {v} again" for w, v in zip(around, reversed(around))]
    texts += [f"{w} wrote from the {v} again" for w in around for v in around] + ["Zebulon knows"]
    found = privacy.find_personal_data(documents(spark, texts))
    clean = {r.doc_id: r.clean for r in found.select("doc_id", privacy.sanitised_text(found["text"], found["_spans"]).alias("clean")).collect()}
    assert clean[0] == "monday  wrote from <email> holiday again"
    assert clean[len(texts) - 1] == " knows"
    assert clean[10] == texts[10]


@pytest.mark.parametrize("n, name", [(6, "Kim"), (60, "Zebulon"), (2000, "Kim")])
def test_names_beside_an_address_are_found_in_any_number_of_texts(spark, n, name):
    around = ["monday", "budget", "garden", "winter", "printer", "holiday"]
    texts = [f"{around[i % 6]} {name} wrote from one@corp.example {around[i // 6 % 6 - i % 6]} again" for i in range(n)]
    texts += [f"{v} wrote from the {w} again {i}" for i in range(n) for v in around[:2] for w in around]
    found = {r.term for r in privacy.revealing_terms(documents(spark, texts)).collect()}
    assert name.lower() in found and not found & {"monday", "wrote", "again"}


def test_names_far_from_an_address_and_edited_copies(spark):
    draw = random.Random(4)
    filler = lambda k: " ".join("".join(draw.choices("aeioulnrst", k=5)) for _ in range(k))
    signed = [f"Zebulon {filler(40)} call +49 30 5550 1234 {filler(3)}" for _ in range(12)]
    base = f"Quentin {filler(200)} mail q@corp.example {filler(60)}".split()
    copies = [" ".join(w if draw.random() > 0.03 else filler(1) for w in base) for _ in range(150)]
    found = {r.term for r in privacy.revealing_terms(documents(spark, signed + copies + [f"call {filler(50)}" for _ in range(300)])).collect()}
    assert found == {"zebulon"}


def test_columns_named_like_working_columns_stay(spark):
    rows = spark.createDataFrame([(1, "a@b.cd", "x", "y", "z")], "doc_id int, text string, _text string, term string, _row string")
    found = privacy.find_personal_data(rows, into="__spans")
    assert found.columns == [*rows.columns, "__spans"] and found.drop("__spans").collect() == rows.collect()


@pytest.mark.parametrize("scan", [license_scan.scan_licenses, privacy.find_personal_data, fingerprints.compare_with_next])
def test_no_documents(spark, scan):
    assert not scan(spark.createDataFrame([], DOCS)).collect()
