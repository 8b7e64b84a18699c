"""Removal of personal data and of terms that give it away.

E-mail and IP addresses, card and phone numbers are found by pattern.  A name
beside an address can tell whose it is even where the address is gone, so
the corpus is asked how much a term reveals: with p(t) the part of texts that
have a term and p(v) the part that have a value, the pointwise mutual
information of both is at most -log p(v), reached when the term never occurs
without the value.  Terms that come close to it, in enough independent
texts, count as personal data wherever they stand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from . import common

# Places where a shorter match could start are skipped, and no repetition backtracks, so long runs take linear time.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TERM = "term"
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
WORD = r"(?<![\p{L}\p{N}])\p{L}{2,}(?![\p{L}\p{N}])"
# Characters on each side of a value in which a word counts as standing beside it.
NEARBY = 60
# Independent texts that a term and a value need together, and the part of a value's information that a term may reveal.
INDEPENDENT, DISCLOSED = 3.0, 0.8
# A term farther from the value must share this much information with it over all texts (in nats), or chance could explain it.
FAR_INFORMATION = 20.0
SPANS = "array<struct<start:int,end:int>>"


def _is_valid(kind: str, hit: Column) -> Column:
    digits = F.regexp_replace(hit, "[^0-9]", "")
    return {"email": F.lit(True), "term": F.lit(True), "ip": hit.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"),
            "card": F.length(digits).between(13, 19) & F.call_function("luhn_check", digits),
            "phone": F.length(digits).between(9, 15)}[kind]


def _spans(kind: str, text: Column, hits: Column, pattern: Column) -> Column:
    """Places of the valid ``hits`` of a pattern; lengths of hits and of what lies between add up to them."""
    gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(hits))
    start = F.struct(F.lit(0).alias("end"), F.array().cast(SPANS).alias("found"))

    def add(seen: Column, pair: Column) -> Column:
        first = seen["end"] + F.length(pair["gap"])
        last = first + F.length(pair["hit"])
        return F.struct(last.alias("end"), F.when(_is_valid(kind, pair["hit"]), F.array_append(
            seen["found"], F.struct(first.alias("start"), last.alias("end")))).otherwise(seen["found"]).alias("found"))

    pairs = F.arrays_zip(gaps.alias("gap"), hits.alias("hit"))
    return F.when(F.size(hits) > 0, F.aggregate(pairs, start, add, lambda seen: seen["found"])).otherwise(F.array().cast(SPANS))


def _with_personal_data(rows: DataFrame) -> DataFrame:
    """``rows`` with a column of spans for each kind, over the column ``_text``."""
    gates = {"email": F.contains("_text", F.lit("@")), "phone": F.contains("_text", F.lit("+"))}
    none = F.array().cast("array<string>")
    hits = rows.withColumns({f"_hits_{k}": F.when(gates.get(k, F.lit(True)), F.regexp_extract_all("_text", F.lit(p), 0)).otherwise(none)
                             for k, p in PATTERNS.items()})
    return hits.withColumns({f"_{k}": _spans(k, F.col("_text"), F.col(f"_hits_{k}"), F.lit(p)) for k, p in PATTERNS.items()}).drop(
        *[f"_hits_{k}" for k in PATTERNS])


def _named(kind: str) -> Column:
    return F.transform(f"_{kind}", lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))


def _words(text: Column | str) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), 0)


def _independent(surroundings: DataFrame) -> DataFrame:
    """How many texts with a value and term are independent, from rows of value, term, around and n.

    This is the number of equally frequent surroundings that would repeat as
    often as these do.  Edited copies of one text mostly share theirs, so a
    thousand copies count hardly more than one, while six kinds of texts
    count as six however often each occurs.
    """
    return surroundings.groupBy("value", "term").agg((F.pow(F.sum("n"), F.lit(2.0)) / F.sum(F.pow("n", F.lit(2.0)))).alias("independent"))


def _mentions(texts: DataFrame) -> DataFrame:
    """A row for each value in ``_text``: text, value, and the words ``before`` and ``after`` it."""
    # explode() would filter on the array's size first and so search every text twice; explode_outer() doesn't.
    places = F.flatten(F.array(*[f"_{k}" for k in PATTERNS]))
    found = _with_personal_data(texts).select("_text", F.explode_outer(places).alias("span")).where("span is not null")
    return found.select(
        F.xxhash64("_text").alias("text"), F.xxhash64(F.lower(F.expr("substring(_text, span.start + 1, span.end - span.start)"))).alias("value"),
        _words(F.expr(f"substring(_text, greatest(span.start - {NEARBY}, 0) + 1, least(span.start, {NEARBY}))")).alias("before"),
        _words(F.expr(f"substring(_text, span.end + 1, {NEARBY})")).alias("after"))


def revealing_terms(docs: DataFrame, disclosed: float = DISCLOSED) -> DataFrame:
    """Terms of ``docs`` (text) that reveal a value found in them: term and ``disclosure``, from 0 to 1.

    A term is a word of two letters or more, anywhere in a text with the
    value.  It needs ``INDEPENDENT`` texts, judged by the word on the other
    side of the value or by the text's least shingle.
    """
    texts = docs.select(F.coalesce("text", F.lit("")).alias("_text"))
    mentions = common.stored(_mentions(texts).distinct(), "private-mentions")
    often = mentions.select("text", "value").distinct().groupBy("value").agg(F.count(F.lit(1)).alias("texts")).where(F.col("texts") >= INDEPENDENT)
    mentions = common.stored(mentions.join(common.small_side(common.stored(often.select("value"), "private-repeated")), "value"), "private-mentions")
    none = mentions.select(F.lit("").alias("term"), F.lit(0.0).alias("disclosure")).where("false")
    if not mentions.take(1):
        return none

    nearest = {"before": F.get("after", F.lit(0)), "after": F.get("before", F.size("before") - 1)}
    near = [mentions.select("text", "value", F.explode(F.array_distinct(side)).alias("term"), F.coalesce(other, F.lit("")).alias("around")) for side, other in nearest.items()]
    near = _independent(near[0].union(near[1]).distinct().groupBy("value", "term", "around").agg(F.count(F.lit(1)).alias("n")))

    values = common.stored(mentions.select("text", "value").distinct(), "private-values")
    held = texts.withColumn("text", F.xxhash64("_text")).join(common.small_side(common.stored(values.select("text").distinct(), "private-texts")), "text", "left_semi")
    # The shingles read the words many times over, so they get a column of their own first.
    held = common.stored(held.select("text", _words("_text").alias("words"))
                         .select("text", F.array_distinct("words").alias("terms"), F.coalesce(F.array_min(common.shingle_hashes(F.col("words"))), F.lit(0)).alias("around"))
                         .groupBy("text").agg(F.first("terms").alias("terms"), F.first("around").alias("around"), F.count(F.lit(1)).alias("copies")), "private-words")
    each = (held.join(values, "text").select("value", "around", "copies", F.explode("terms").alias("term"))
            .groupBy("value", "term", "around").agg(F.count(F.lit(1)).alias("n"), F.sum("copies").alias("copies")))
    each = common.stored(each, "private-pairs")
    with_value = held.join(values, "text").groupBy("value").agg(F.sum("copies").alias("with_value"))
    information = F.log(F.greatest(F.lit(2.0), F.lit(float(texts.count())) / F.col("with_value")))
    pairs = (each.groupBy("value", "term").agg(F.sum("copies").alias("together"), F.sum("n").alias("texts")).where(F.col("texts") >= INDEPENDENT)
             .join(_independent(each), ["value", "term"]).join(near.withColumnRenamed("independent", "beside"), ["value", "term"], "left")
             .join(with_value, "value").withColumn("information", information)
             .where((F.col("beside") >= INDEPENDENT)
                    | (F.col("independent") >= INDEPENDENT) & (F.col("beside").isNotNull() | (F.col("independent") * F.col("information") >= FAR_INFORMATION))))
    pairs = common.stored(pairs, "private-pairs")
    if not pairs.take(1):
        return none
    # Counted for all words before the join, which so has one row for each pair.
    with_term = texts.select(F.explode_outer(F.array_distinct(_words("_text"))).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("with_term"))
    share = 1 - F.log(F.greatest(F.lit(1.0), F.col("with_term") / F.col("together"))) / F.col("information")
    judged = with_term.join(common.small_side(pairs), "term").withColumn("disclosure", share)
    return common.stored(judged.where(F.col("disclosure") >= disclosed).groupBy("term").agg(F.max("disclosure").alias("disclosure")), "revealing-terms")


def find_personal_data(docs: DataFrame, disclosed: float = DISCLOSED, into: str = "_spans") -> DataFrame:
    """``docs`` (text and others) with ``into``: kind, start and end of all personal data.

    Spans are in order of kind (e-mail, IP, card, phone, revealing term) and
    start, count characters from 0 and may overlap between kinds.  Null and
    empty texts have none.  Rows and their other columns stay as they are; a
    column named like ``into`` is replaced.
    """
    terms = revealing_terms(docs, disclosed)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"), F.coalesce("text", F.lit("")).alias("_text"))
    if terms.take(1):
        words = rows.select(F.xxhash64("_text").alias("_id"), F.explode_outer(F.array_distinct(_words("_text"))).alias("term"))
        held = words.join(common.small_side(terms.select("term")), "term", "left_semi").groupBy("_id").agg(
            F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), F.array_join(F.array_sort(F.collect_set("term")), "|"), F.lit(r")(?![\p{L}\p{N}])")).alias("_pattern"))
        rows = rows.withColumn("_id", F.xxhash64("_text")).join(common.small_side(common.stored(held, "term-rows")), "_id", "left").drop("_id")
        hits = F.coalesce(F.regexp_extract_all("_text", F.col("_pattern"), 0), F.array().cast("array<string>"))
        rows = rows.withColumn("_hits", hits).withColumn(f"_{TERM}", _spans(TERM, F.col("_text"), F.col("_hits"), F.col("_pattern"))).drop("_hits", "_pattern")
    else:
        rows = rows.withColumn(f"_{TERM}", F.array().cast(SPANS))
    kept = [F.col(f"_row.`{c}`") for c in docs.columns if c.lower() != into.lower()]
    return _with_personal_data(rows).select(*kept, F.concat(*map(_named, [*PATTERNS, TERM])).alias(into))


def sanitised_text(text: Column, spans: Column) -> Column:
    """The text with each value generalised to its kind, as in "<email>", and revealing terms removed."""
    state = F.struct(F.lit(0).alias("end"), F.array().cast("array<string>").alias("parts"))
    in_order = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), (-s["end"]).alias("back"), s["kind"].alias("kind"))))

    def add(seen: Column, span: Column) -> Column:
        name = F.when(span["kind"] == TERM, F.lit("")).otherwise(F.concat(F.lit("<"), span["kind"], F.lit(">")))
        kept = F.substring(text, seen["end"] + 1, span["start"] - seen["end"])
        return F.struct(F.greatest(seen["end"], -span["back"]).alias("end"),
                        F.when(span["start"] < seen["end"], seen["parts"]).otherwise(F.concat(seen["parts"], F.array(kept, name))).alias("parts"))

    done = F.aggregate(in_order, state, add)
    whole = F.transform(F.array(done), lambda d: F.concat(F.array_join(d["parts"], ""), F.substring(text, d["end"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, F.get(whole, F.lit(0))).otherwise(text)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every stored document: counts, a checksum of the pattern matches, and all spans."""
    found = find_personal_data(common.documents(spark, data_dir).select("doc_id", "text")).select("doc_id", "_spans")
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("_spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    base = F.filter("_spans", lambda s: s["kind"] != TERM)
    return found.select("doc_id", *map(count, PATTERNS), F.sha2(written(base), 256).alias("base_sha256"), written(F.col("_spans")).alias("spans"))
