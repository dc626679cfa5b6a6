"""Personal data in texts: known forms, and what stands where they usually stand.

E-mail addresses, IP addresses, card and phone numbers are found by their form.
They are seeds: the two words before them become patterns. A pattern that
introduces almost nothing but personal data reveals identifiers that have none
of the known forms. What is revealed lends its score to further patterns, for
some rounds.

Most pairs of words that ever precede personal data precede anything else far
more often. They are given up on a small part of the texts: what a pattern
introduces there already is too much for the whole. Only the few patterns that
are left are looked up in all texts, and places only for those that reveal
something.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Runs are matched possessively and never re-entered, so no text takes quadratic time.
FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = list(FORMS)
# Whether a known form begins in the first word of a text.
_KNOWN_START = (r"^\S*(?:@[A-Za-z0-9-]+\.|[0-9]\.[0-9]+\.[0-9]+\.[0-9]|\+[0-9][\x20().0-9-]+[0-9]|(?:[0-9][\x20-]?){15,18}[0-9])")
ROUNDS = 3
CONFIDENCE = 0.8
SUPPORT = 3
# Patterns are tested on one in so many texts, then on more, and last on all.
SHARES = (64, 8, 1)
FILTER_BITS = 18
_CONTEXT = 200


def _scanned(docs: DataFrame) -> DataFrame:
    """doc_id, text_hash, row and found: every match of a form with the length of the text since the last one and the two words before it.

    Each step is a projection of its own, so that no text is searched twice for the same form.
    """
    rows = docs.withColumn("row", F.monotonically_increasing_id())
    rows = rows.withColumns({kind: F.regexp_extract_all("text", F.lit(form), F.lit(0)) for kind, form in FORMS.items()})
    gaps = {f"{kind}_gaps": F.when(F.size(kind) > 0, F.split("text", form, -1)) for kind, form in FORMS.items()}
    rows = rows.select("doc_id", "text_hash", "row", *FORMS, *[gap.alias(name) for name, gap in gaps.items()])
    end = lambda text: F.right(F.coalesce(text, F.lit("")), F.lit(_CONTEXT))
    words = lambda text: F.regexp_replace(F.lower(F.regexp_extract(end(text), r"(?:^|\s)(\S+\s+\S+)\s+$", 1)), r"\s+", " ")

    def listed(kind: str) -> Column:
        def match(value: Column, k: Column) -> Column:
            gap = F.get(f"{kind}_gaps", k)
            before = F.concat(end(F.get(f"{kind}_gaps", k - 1)), F.coalesce(F.get(kind, k - 1), F.lit("")), gap)
            return F.struct(F.lit(kind).alias("kind"), F.length(gap).cast("long").alias("gap"), value.alias("value"), words(before).alias("pattern"))
        return F.transform(kind, match)

    return rows.select("doc_id", "text_hash", "row", F.concat(*map(listed, FORMS)).alias("found"))


def _marked(rows: DataFrame, *keys: str):
    """A test whether a pair of words may be among ``rows``, by 2 ** ``FILTER_BITS`` bits that travel with the plan."""
    place = lambda key: F.xxhash64(*key).bitwiseAND((1 << FILTER_BITS) - 1)
    bits = rows.select(place(keys).alias("at")).groupBy(F.shiftright("at", 6).alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(at & 63 as int)))").alias("bits"))
    table = [0] * (1 << FILTER_BITS - 6)
    for word, value in bits.collect():
        table[word] = value
    table = F.from_json(F.lit(json.dumps(table)), "array<bigint>")  # read once, when the plan is made

    def may_hold(*key: Column) -> Column:
        at = place(key)
        return F.getbit(F.get(table, F.shiftright(at, 6).cast("int")), at.bitwiseAND(63).cast("int")) == 1
    return may_hold


def _introduced(texts: DataFrame, patterns: DataFrame) -> DataFrame:
    """pattern, value: the different words without a known form that stand behind the patterns."""
    may_hold = _marked(patterns.select(F.split("pattern", " ").alias("w")).select(F.get("w", 0).alias("a"), F.get("w", 1).alias("b")), "a", "b")
    word = lambda i: F.get("words", i)
    places = F.when(F.size("words") > 2, F.filter(F.sequence(F.lit(2), F.size("words") - 1), lambda i: may_hold(word(i - 2), word(i - 1))))
    behind = F.transform("places", lambda i: F.struct(
        F.concat_ws(" ", word(i - 2), word(i - 1)).alias("pattern"), word(i).alias("value"),
        F.array_join(F.slice("words", i + 1, 8), " ").rlike(_KNOWN_START).alias("known")))
    return (texts.select(F.split(F.lower("text"), r"\s+").alias("words")).withColumn("places", places)
            .select(F.explode(behind).alias("x")).select("x.*").where("not known and value != ''").select("pattern", "value").distinct()
            .join(patterns.select("pattern").distinct(), "pattern", "left_semi"))


def _trusted(texts: DataFrame, seeds: DataFrame, rounds: int, confidence: float, support: int) -> DataFrame | None:
    """pattern, as_kind of the patterns that reveal something, from seeds of pattern, kind, value and score."""
    share = lambda others: F.col("score") / (F.col("n") + others + 0.5)
    trusted = None
    for _ in range(rounds):
        n = seeds.groupBy("pattern").agg(F.count_distinct("value").alias("n"))
        # One word without a score has to fit in, or there is nothing to reveal.
        able = (seeds.groupBy("pattern", "kind").agg(F.sum("score").alias("score"), F.count(F.lit(1)).alias("support")).where(F.col("support") >= support)
                .join(n, "pattern").where(share(1) >= confidence).select("pattern", "kind", "score", "n").checkpoint())
        for part in SHARES:
            if able.isEmpty():
                return trusted
            found = _introduced(texts.where(F.pmod("text_hash", F.lit(part)) == 0), able)
            new = found.join(seeds.select("pattern", "value").distinct(), ["pattern", "value"], "left_anti").checkpoint()
            able = (able.join(new.groupBy("pattern").agg(F.count(F.lit(1)).alias("others")), "pattern", "left")
                    .withColumn("trust", share(F.coalesce("others", F.lit(0)))).where(F.col("trust") >= confidence)
                    .select("pattern", "kind", "score", "n", "trust").checkpoint())
        best = able.groupBy("pattern").agg(F.max_by(F.struct("kind", "trust"), F.struct("trust", "kind")).alias("x")).select("pattern", "x.*")
        revealed = new.join(best, "pattern").checkpoint()
        if revealed.isEmpty():
            return trusted
        reveals = revealed.select("pattern", F.col("kind").alias("as_kind")).distinct()
        trusted = reveals if trusted is None else trusted.unionByName(reveals.join(trusted, "pattern", "left_anti")).checkpoint()
        values = revealed.groupBy("value", "kind").agg(F.max("trust").alias("score"))
        seeds = (seeds.unionByName(_before(texts, values)).groupBy("pattern", "kind", "value").agg(F.max("score").alias("score")).checkpoint())
    return trusted


def _before(texts: DataFrame, values: DataFrame) -> DataFrame:
    """The patterns that stand before revealed values anywhere."""
    may_hold, word = _marked(values, "value"), lambda i: F.get("words", i)
    places = F.when(F.size("words") > 2, F.filter(F.sequence(F.lit(2), F.size("words") - 1), lambda i: may_hold(word(i))))
    found = F.transform("places", lambda i: F.struct(F.concat_ws(" ", word(i - 2), word(i - 1)).alias("pattern"), word(i).alias("value")))
    return (texts.select(F.split(F.lower("text"), r"\s+").alias("words")).withColumn("places", places)
            .select(F.explode(found).alias("x")).select("x.*").distinct().join(values, "value").select("pattern", "kind", "value", "score"))


def _located(texts: DataFrame, trusted: DataFrame) -> DataFrame:
    """doc_id, text_hash and more: the words behind trusted patterns, with their places."""
    may_hold = _marked(trusted.select(F.split("pattern", " ").alias("w")).select(F.get("w", 0).alias("a"), F.get("w", 1).alias("b")), "a", "b")
    rows = texts.withColumns({"row": F.monotonically_increasing_id(), "words": F.split("text", r"\s+"), "pieces": F.split("text", r"(?<=\s)(?=\S)")})
    before = lambda i, k: F.lower(F.get("words", i - k))
    places = F.when(F.size("words") > 2, F.filter(F.sequence(F.lit(2), F.size("words") - 1), lambda i: may_hold(before(i, 2), before(i, 1))))

    def hit(i: Column, k: Column) -> Column:
        last = F.coalesce(F.get("places", k - 1), F.lit(0))
        return F.struct(F.concat_ws(" ", before(i, 2), before(i, 1)).alias("pattern"), F.get("words", i).alias("value"),
                        F.length(F.array_join(F.slice("pieces", last + 1, i - last), "")).alias("gap"))

    so_far = Window.partitionBy("row").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    hits = (rows.withColumn("places", places).select("doc_id", "text_hash", "row", F.posexplode(F.transform("places", hit)).alias("at", "x"))
            .select("doc_id", "text_hash", "row", "at", "x.*").withColumn("start", F.sum("gap").over(so_far)))
    span = F.struct(F.col("as_kind").alias("kind"), "start", (F.col("start") + F.length("value")).alias("end"), "value", F.lit(False).alias("by_form"))
    return (hits.where("value != ''").join(trusted, "pattern").groupBy("doc_id", "text_hash").agg(F.collect_set(span).alias("more")))


def _luhn(digits: Column) -> Column:
    """Whether the card number's weighted digit sum ends in 0."""
    doubled = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
    numbers = F.transform(F.split(F.reverse(digits), ""), lambda x: F.try_to_number(x, F.lit("9")).cast("int"))
    weighted = F.transform(numbers, lambda d, i: F.when(i % 2 == 1, doubled(d)).otherwise(d))
    return F.aggregate(weighted, F.lit(0), lambda a, x: a + F.coalesce(x, F.lit(0))) % 10 == 0


def _holds(kind: Column, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    n = F.length(digits)
    small = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2}|)"
    return (F.when(kind == "ip", value.rlike(rf"^{small}(?:\.{small}){{3}}$"))
            .when(kind == "card", F.when(n.between(16, 19), _luhn(digits)).otherwise(False))
            .when(kind == "phone", n.between(8, 15)).otherwise(True))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rounds: int = ROUNDS,
                       confidence: float = CONFIDENCE, support: int = SUPPORT) -> DataFrame:
    """doc_id and spans of every document: kind, start, end (code points, end exclusive), value and by_form.

    Spans are ordered by kind, as in ``KINDS``, and start. by_form is false for
    what patterns revealed. A pattern is the two words before a value. It needs
    ``support`` different values of one kind, and these a share of at least
    ``confidence`` of all different words it introduces. Words that overlap a
    value of a known form are never revealed. Null texts are empty and have no
    spans. Rows that repeat are each reported.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).withColumn("text_hash", F.xxhash64("text"))
    scanned = _scanned(texts).checkpoint()
    after = Window.partitionBy("row", "kind").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    length = F.length("value")
    spans = (scanned.select("row", F.posexplode("found").alias("at", "x")).select("row", "at", "x.*")
             .withColumn("end", F.sum(F.col("gap") + length).over(after)).withColumn("start", F.col("end") - length)
             .where(_holds(F.col("kind"), F.col("value"))).select("row", "kind", "start", "end", "value", "pattern").checkpoint())
    seeds = spans.where("pattern != ''").select("pattern", "kind", F.lower("value").alias("value"), F.lit(1.0).alias("score")).distinct()
    trusted = _trusted(texts, seeds, rounds, confidence, support)

    kind = "array<struct<kind:string,start:bigint,end:bigint,value:string,by_form:boolean>>"
    listed = spans.groupBy("row").agg(F.collect_list(F.struct("kind", "start", "end", "value", F.lit(True).alias("by_form"))).cast(kind).alias("spans"))
    none = F.array().cast(kind)
    found = scanned.select("row", "doc_id", "text_hash").join(listed, "row", "left").withColumn("spans", F.coalesce("spans", none))
    if trusted is not None:
        more = _located(texts, trusted).select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"), F.col("more").cast(kind).alias("more"))
        apart = lambda x: ~F.exists("spans", lambda y: (y["start"] < x["end"]) & (x["start"] < y["end"]))
        found = (found.join(more, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")), "left")
                 .withColumn("spans", F.concat("spans", F.filter(F.coalesce("more", none), apart))))
    order = lambda x: F.struct(F.array_position(F.lit(KINDS), x["kind"]).alias("order"), x["start"].alias("start"), x.alias("span"))
    return found.select("doc_id", F.transform(F.array_sort(F.transform("spans", order)), lambda x: x["span"]).alias("spans"))
