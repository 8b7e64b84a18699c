"""License detection by ordered signature rules.

A rule is a pattern for one way to name one license, in full or in short, or
for a sentence that its text is known by.  A keyword that the
rule's matches always contain is looked for first, so most patterns never
run.  Where detections overlap, one that lies inside another is dropped; of
two with the same extent the rule listed first wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from . import common

# Label, keyword, name in lower case (a space stands for any separators), SPDX identifiers.
LICENSES = [
    ("agpl", "affero", "(?:gnu )?affero (?:general public licen[sc]e|gpl)", "agpl-[0-9.]+(?:-only|-or-later)?"),
    ("lgpl", "lesser", "(?:gnu )?lesser (?:general public licen[sc]e|gpl)", "lgpl-[0-9.]+(?:-only|-or-later)?"),
    ("lgpl", "library", "(?:gnu )?library general public licen[sc]e", "lgpl-2.0"),
    ("fdl", "documentation", "(?:gnu )?free documentation licen[sc]e", "gfdl-[0-9.]+"),
    ("gpl", "public", "(?:gnu (?:general )?|general )public licen[sc]e", "gpl-[0-9.]+(?:-only|-or-later)?"),
    ("mit", "mit", "mit licen[sc]e", "mit(?:-0)?"),
    ("apache", "apache", "apache (?:software )?licen[sc]e", "apache-[0-9.]+"),
    ("bsd", "bsd", "(?:(?:new|simplified|modified|[0-4] clause) )?bsd (?:style )?licen[sc]e", "bsd-[0-4]-clause"),
    ("mpl", "mozilla", "mozilla public licen[sc]e", "mpl-[0-9.]+"),
    ("epl", "eclipse", "eclipse public licen[sc]e", "epl-[0-9.]+"),
    ("cddl", "distribution", "common development and distribution licen[sc]e", "cddl-[0-9.]+"),
    ("eupl", "european", "european union public licen[sc]e", "eupl-[0-9.]+"),
    ("isc", "isc", "isc licen[sc]e", "isc"),
    ("zlib", "zlib", "zlib licen[sc]e", "zlib"),
    ("boost", "boost", "boost software licen[sc]e", "bsl-1.0"),
    ("artistic", "artistic", "artistic licen[sc]e", "artistic-[0-9.]+"),
    ("python", "python", "python software foundation licen[sc]e", "psf-2.0"),
    ("ofl", "font", "(?:sil )?open font licen[sc]e", "ofl-[0-9.]+"),
    ("odbl", "database", "open database licen[sc]e", "odbl-[0-9.]+"),
    ("ms-pl", "microsoft", "microsoft public licen[sc]e", "ms-pl"),
    ("wtfpl", "public", "do what the fuck you want to public licen[sc]e", "wtfpl"),
    ("postgresql", "postgresql", "postgresql licen[sc]e", "postgresql"),
    ("openssl", "openssl", "openssl licen[sc]e", "openssl"),
    ("elastic", "elastic", "elastic licen[sc]e", "elastic-[0-9.]+"),
    ("busl", "business", "business source licen[sc]e", "busl-1.1"),
    ("sspl", "server", "server side public licen[sc]e", "sspl-1.0"),
    ("unlicense", "unlicense", "unlicense", "unlicense"),
    ("cc0", "creative", "creative commons (?:zero|cc0)", "cc0-1.0"),
    ("cc-by-nc", "creative", "creative commons attribution non ?commercial", "cc-by-nc(?:-sa|-nd)?-[0-9.]+"),
    ("cc-by-sa", "creative", "creative commons attribution share ?alike", "cc-by-sa-[0-9.]+"),
    ("cc-by-nd", "creative", "creative commons attribution no ?deriv(?:ative)?s?", "cc-by-nd-[0-9.]+"),
    ("cc-by", "creative", "creative commons attribution", "cc-by-[0-9.]+"),
]
# Label, keyword and short name.  "Apache 2.0.52" and "Apache 2.4" are web servers.
SHORT_NAMES = [
    ("agpl", "agpl", "(?:gnu )?agpl(?: ?v?[0-9]+)?"),
    ("lgpl", "lgpl", "(?:gnu )?lgpl(?: ?v?[0-9]+)?"),
    ("gpl", "gpl", "(?:gnu )?gpl(?: ?v?[0-9]+)?"),
    ("fdl", "fdl", "(?:gnu fdl|gfdl)(?: ?v?[0-9]+)?"),
    ("apache", "apache", "apache (?:version |v ?)?(?:1[.][01]|2[.]0)(?![.]?[0-9])"),
    ("mit", "mit", "mit licen[sc]ed"),
    ("apache", "apache", "apache licen[sc]ed"),
    ("bsd", "bsd", "bsd licen[sc]ed"),
    ("bsd", "clause", "(?:bsd [0-4] clause|[0-4] clause bsd)(?: licen[sc]e)?"),
    ("mpl", "mpl", "mpl ?v?(?:1[.][01]|2[.]0)"),
    ("epl", "epl", "epl ?v?[12][.]0"),
    ("cddl", "cddl", "cddl"),
    ("eupl", "eupl", "eupl"),
    ("ofl", "ofl", "sil ofl"),
    ("odbl", "odbl", "odbl"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("sspl", "sspl", "sspl"),
    ("cc0", "cc0", "cc0"),
    ("cc0", "zero", "cc zero"),
    ("cc-by-nc", "by", "(?:cc|creative commons) by ?nc(?: ?(?:sa|nd))?"),
    ("cc-by-sa", "by", "(?:cc|creative commons) by ?sa"),
    ("cc-by-nd", "by", "(?:cc|creative commons) by ?nd"),
    ("cc-by", "by", "(?:cc|creative commons) by"),
]
# Names that are also common words or other products, so they count only after "licensed under" and the like.
PLAIN_NAMES = [("mit", "mit", "mit"), ("apache", "apache", "apache(?: ?v?[12])?"), ("bsd", "bsd", "bsd"), ("isc", "isc", "isc"),
               ("zlib", "zlib", "zlib"), ("mpl", "mpl", "mpl"), ("epl", "epl", "epl"), ("ofl", "ofl", "ofl")]
# Label, keyword and name in French, Spanish and German.  "Mit Lizenz" is German for "with a license", so that name needs
# its hyphen or "unter" before it.
TRANSLATED = [
    ("mit", "mit", "licen(?:ce|cia) (?:du |del? )?mit"),
    ("mit", "mit", "(?:unter (?:der |einer )?mit lizenz|mit-lizenz)"),
    ("apache", "apache", "(?:licen(?:ce|cia) (?:de )?apache|apache lizenz)"),
    ("bsd", "bsd", "(?:licen(?:ce|cia) (?:de )?bsd|bsd lizenz)"),
    ("isc", "isc", "(?:licen(?:ce|cia) (?:de )?isc|isc lizenz)"),
    ("zlib", "zlib", "(?:licen(?:ce|cia) (?:de )?zlib|zlib lizenz)"),
    ("mpl", "mozilla", "(?:licen(?:ce publique|cia p.blica) (?:de )?mozilla|mozilla lizenz)"),
    ("epl", "eclipse", "(?:licen(?:ce publique|cia p.blica) (?:de )?eclipse|eclipse lizenz)"),
    ("gpl", "licen", "licen(?:ce publique g.n.rale|cia p.blica general)(?: (?:de )?gnu)?"),
    ("cc-by-nc", "creative", "creative commons (?:attribution pas d utilisation commerciale|atribuci.n no ?comercial|namensnennung nicht kommerziell)"),
    ("cc-by-sa", "creative", "creative commons (?:attribution partage dans les m.mes conditions|atribuci.n compartir ?igual|namensnennung weitergabe unter gleichen bedingungen)"),
    ("cc-by", "creative", "creative commons (?:atribuci.n|namensnennung)"),
]
# Label, keyword and a sentence or address that only this license's text or notice has.
SENTENCES = [
    ("boost", "permission", "permission is hereby granted free of charge to any person or organi[sz]ation obtaining a copy"),
    ("ofl", "permission", "permission is hereby granted free of charge to any person obtaining a copy of the font software"),
    ("mit", "permission", "permission is hereby granted free of charge(?: to any person obtaining a copy)?"),
    ("mit", "permission", "the above copyright notice and this permission notice shall be included in all copies"),
    ("isc", "permission", "permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd", "redistribution", "redistribution and use in source and binary forms"),
    ("bsd", "endorse", "names of its contributors may be used to endorse or promote products derived from this software"),
    ("apache", "writing", "unless required by applicable law or agreed to in writing software distributed under the licen[sc]e is distributed on an as is basis"),
    ("mpl", "mpl", "if a copy of the mpl was not distributed with this file"),
    ("zlib", "altered", "altered source versions must be plainly marked as such"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("cc0", "deed", "associated a work with this deed has dedicated the work to the public domain"),
    ("cc0", "creativecommons", "creativecommons org publicdomain zero"),
    ("cc-by-nc", "creativecommons", "creativecommons org licenses by nc(?: sa| nd)?"),
    ("cc-by-sa", "creativecommons", "creativecommons org licenses by sa"),
    ("cc-by-nd", "creativecommons", "creativecommons org licenses by nd"),
    ("cc-by", "creativecommons", "creativecommons org licenses by"),
    ("mit", "opensource", "opensource org licenses? mit"),
    ("apache", "apache", "apache org licenses license [12]"),
]
# Confidence and wording around a name ({n}); the surest and longest wordings come first.
WORDINGS = [
    (1.0, "this (?:work|software|program|file|project|document|library|package) is licensed under (?:the |an? )?{n}"),
    (1.0, "permission is (?:hereby )?granted under (?:the terms of )?(?:the |an? )?{n}"),
    (0.98, "licensed under (?:the terms of )?(?:the |an? )?{n}"),
    (0.98, "released under (?:the terms of )?(?:the |an? )?{n}"),
    (0.98, "distributed under (?:the terms of )?(?:the |an? )?{n}"),
    (0.98, "published under (?:the terms of )?(?:the |an? )?{n}"),
    (0.95, "available under (?:the terms of )?(?:the |an? )?{n}"),
    (0.95, "(?:redistribute|modify) it under the terms of (?:the |an? )?{n}"),
    (0.9, "subject to (?:the terms of )?(?:the |an? )?{n}"),
    (0.9, "covered by (?:the |an? )?{n}"),
    (0.9, "{n} (?:version |v)?[0-9]+(?:[.][0-9]+)*"),
    (0.7, "see (?:the |an? )?{n}"),
    (0.6, "{n}"),
]
SPACE = "[^0-9a-z]+"
RULE_TYPE = "array<struct<keyword:string,rules:array<struct<rank:int,label:string,score:double,pattern:string>>>>"
# Every rule's matches contain one of these; looked for once per document, at the starts of words with a fitting letter.
GATE = ("(?<![0-9a-z])(?=[acefglmoprstuw0-4])(?:(?:un)?licen[sc]|lizenz|spdx|wtfpl|sspl|creative ?commons|[al]?gpl|g?fdl|cddl|eupl|odbl|sil ofl|cc0|cc (?:by|zero)"
        "|apache (?:v|[12])|[0-4] clause|[em]pl ?v?[12]|(?:under|terms of) (?:(?:the|an?) )?(?:mit|apache|bsd|isc|zlib|mpl|epl|ofl)"
        "|permission (?:is hereby|notice|to use)|redistribution and use|endorse or promote|plainly marked|copy of the mpl|unencumbered|this deed)")


def _spaced(pattern: str) -> str:
    """The pattern with any separators in place of its spaces."""
    return pattern.replace(" ?", f"(?:{SPACE})?").replace(" ", SPACE)


def signature_rules() -> list[tuple[str, int, str, float, str]]:
    """Keyword, rank, label, confidence and pattern of every rule, in priority order."""
    names = [(label, keyword, name) for label, keyword, name, _ in LICENSES] + SHORT_NAMES
    rules = [("spdx", label, 1.0, f"spdx license identifier {spdx}") for label, _, _, spdx in LICENSES]
    rules += [(keyword, label, 1.0, sentence) for label, keyword, sentence in SENTENCES]
    rules += [(keyword, label, 0.9, name) for label, keyword, name in TRANSLATED]
    rules += [(keyword, label, score, wording.replace("{n}", name))
              for score, wording in WORDINGS for label, keyword, name in names + (PLAIN_NAMES if score > 0.9 else [])]
    return [(k, rank, label, score, f"(?<![0-9a-z]){_spaced(pattern)}(?![0-9a-z])") for rank, (k, label, score, pattern) in enumerate(rules)]


def _rule_table() -> Column:
    """The rules by keyword, as one constant."""
    by_keyword: dict[str, list] = {}
    for keyword, *rule in signature_rules():
        by_keyword.setdefault(keyword, []).append(F.struct(*map(F.lit, rule)))
    return F.array(*[F.struct(F.lit(k), F.array(*rules)) for k, rules in by_keyword.items()]).cast(RULE_TYPE)


def _matches(text: Column, rule: Column) -> Column:
    """Extents of a rule's matches: each find takes the text before a match with it, so lengths add up to places."""
    pattern = F.concat(F.lit(r"(?s)\G(.*?)("), rule["pattern"], F.lit(")"))
    pairs = F.arrays_zip(F.regexp_extract_all(text, pattern, 0).alias("upto"), F.regexp_extract_all(text, pattern, 2).alias("hit"))
    start = F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<start:int,back:int,rank:int,label:string,score:double>>").alias("found"))

    def add(seen: Column, pair: Column) -> Column:
        end = seen["end"] + F.length(pair["upto"])
        return F.struct(end.alias("end"), F.array_append(seen["found"], F.struct(
            (end - F.length(pair["hit"])).alias("start"), (-end).alias("back"), rule["rank"].alias("rank"),
            rule["label"].alias("label"), rule["score"].alias("score"))).alias("found"))

    return F.aggregate(pairs, start, add, lambda seen: seen["found"])


def _outermost(detections: Column) -> Column:
    """Labels and best score of the detections that lie in no other one.

    Sorted by start, then longest, then rank, a detection lies in another if
    and only if it doesn't reach beyond the furthest end so far.
    """
    start = F.struct(F.lit(-1).alias("end"), F.array().cast("array<string>").alias("labels"), F.lit(0.0).alias("score"))
    return F.aggregate(F.array_sort(detections), start, lambda seen, d: F.when(-d["back"] > seen["end"], F.struct(
        (-d["back"]).alias("end"), F.array_union(seen["labels"], F.array(d["label"])).alias("labels"),
        F.greatest(seen["score"], d["score"]).alias("score"))).otherwise(seen))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licenses named in each row of ``docs`` (doc_id, text), found over the whole text.

    ``n_base`` counts the places of the plain phrases "mit license", "apache
    license" and "general public license" as consecutive words;
    ``first_word`` and ``last_word`` are the first and last such place.
    ``labels`` adds what the rules find, and ``score`` is the surest
    surviving rule's confidence (0 without any).  Null and empty texts have
    no words and no labels.
    """
    texts = docs.select("doc_id", common.ascii_lower(F.coalesce("text", F.lit(""))).alias("low"))
    words = texts.select("doc_id", "low", F.regexp_extract_all("low", F.lit(common.WORD), 0).alias("words"))
    at = lambda i: F.get(F.col("words"), i)
    last = F.filter(F.sequence(F.lit(1), F.size("words") - 1), lambda i: (at(i) == "license") & (
        at(i - 1).isin("mit", "apache") | (at(i - 1) == "public") & (i >= 2) & (at(i - 2) == "general")))
    places = F.transform(last, lambda i: F.when(at(i - 1) == "public", F.struct((i - 2).alias("word"), F.lit("gpl").alias("label")))
                         .otherwise(F.struct((i - 1).alias("word"), at(i - 1).alias("label"))))
    none = F.array().cast("array<struct<word:int,label:string>>")
    found = words.select(
        "doc_id", F.size("words").cast("bigint").alias("n_words"),
        F.when(F.contains("low", F.lit("license")) & (F.size("words") > 1), places).otherwise(none).alias("places"),
        F.when(F.col("low").rlike(_spaced(GATE)), F.flatten(F.transform(
            F.flatten(F.transform(F.filter(_rule_table(), lambda k: F.contains(F.col("low"), k["keyword"])), lambda k: k["rules"])),
            lambda rule: _matches(F.col("low"), rule)))).alias("detections"))
    judged = found.select("doc_id", "n_words", "places", F.array_sort(F.array_distinct(F.col("places.label"))).alias("base"),
                          _outermost("detections").alias("outer"))
    return judged.select(
        "doc_id", "n_words", F.size("places").cast("bigint").alias("n_base"),
        F.array_min("places.word").cast("bigint").alias("first_word"), F.array_max("places.word").cast("bigint").alias("last_word"),
        F.array_join("base", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("base", F.coalesce("outer.labels", F.array().cast("array<string>")))), ",").alias("labels"),
        F.coalesce(F.col("outer.score"), F.lit(0.0)).alias("score"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses named in every stored document."""
    return scan_licenses(common.documents(spark, data_dir))
