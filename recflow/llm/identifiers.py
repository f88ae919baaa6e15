"""Personal identifiers in text: known forms, and others found by the company they keep.

Four kinds are recognised by their form: e-mail addresses, IP addresses, card
numbers and phone numbers.  These are the seeds.  The words around them make
lexical patterns such as "call me at _", and the same patterns stand around
identifiers that no form covers: a phone number without its country code, a card
number with a wrong digit, an address at a local host.

Patterns and the number-like mentions they surround are a graph.  A pattern is as
reliable for a kind as the mentions it holds, and a mention as reliable as its
patterns; both are worked out in turn, starting from the seeds.  Mentions that
could not be of the kind by their shape, such as years, speak against a pattern.
Those that end up reliable are added wherever they stand.

Everything is DataFrame operations.  Texts are read once; what follows works on
mentions only.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recflow.llm.manifest import digest
from recflow.llm.staging import staged

# In the order in which spans are listed.  Possessive quantifiers, and a look at the character
# before, keep long runs of one class from being tried again from every place in them.
KINDS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# A token with a digit or an at sign, and the groups of digits that follow it.
MENTION = (r"(?<![A-Za-z0-9@._%+-])[(]?[A-Za-z._%+-]*+[0-9@][A-Za-z0-9@._%+-]*+"
           r"(?:[)]?\x20?[(]?[0-9][0-9./-]*+)*+")
# What an identifier of unknown form must at least look like.
SHAPES = {
    "email": r"^[^@]+@[^@]+$",
    "ip": r"^[0-9]+(?:\.[0-9]+){3}$",
    "card": r"^[0-9](?:[ -]?[0-9]){11,18}$",
    "phone": r"^[(+]?[0-9](?:[ ()./-]{0,2}[0-9]){6,14}$",
}
ROUNDS = 3
SEEDS = 3  # different seeds that make a pattern count
RELIABLE = 0.8
NEAR = 100  # characters beside a mention that hold its nearest words

_MENTION = len(KINDS)  # stands for a mention where others have the number of their kind
_WORD = r"[^\x20\x09-\x0D]+"
_MATCH = "array<struct<kind:int,n:int,gap:int,found:string,head:string,tail:string>>"


def _valid(kind: str, found: Column) -> Column:
    """Whether a match of the kind's pattern is one indeed."""
    digits = F.regexp_replace(found, "[^0-9]", "")
    return {"email": F.lit(True),
            "ip": F.forall(F.split(found, r"\."), lambda part: F.coalesce(part.try_cast("int"), F.lit(256)) <= 255),
            "card": F.char_length(digits).between(13, 19) & F.call_function("luhn_check", digits),
            "phone": F.char_length(digits).between(9, 15)}[kind]


def _matches(number: int, between: Column, found: Column) -> Column:
    """Matches with the size of the gap before each; what follows the last one has no match.

    Mentions also get the text at both ends of the gap.
    """
    def one(pair: Column, n: Column) -> Column:
        gap = pair["between"]
        near = [F.left(gap, F.lit(NEAR)), F.right(gap, F.lit(NEAR))] if number == _MENTION else [F.lit(None)] * 2
        return F.struct(F.lit(number).alias("kind"), n.alias("n"), F.char_length(gap).alias("gap"),
                        pair["found"].alias("found"), *[c.cast("string").alias(a) for c, a in zip(near, ("head", "tail"))])

    return F.transform(F.arrays_zip(between.alias("between"), found.alias("found")), one)


def _marked(documents: DataFrame) -> DataFrame:
    """Every document with all matches of all patterns, found in one pass over the texts."""
    patterns = [*KINDS.values(), MENTION]
    rows = documents.select("doc_id", F.monotonically_increasing_id().alias("row"),
                            F.coalesce("text", F.lit("")).alias("text"))
    # Most texts have no match of most patterns: only the others are cut up.
    rows = rows.select("*", *[F.regexp_extract_all("text", F.lit(p), F.lit(0)).alias(f"found_{n}")
                              for n, p in enumerate(patterns)])
    none = F.array().cast(_MATCH)
    return rows.select("doc_id", "row", F.concat(*[
        F.when(F.size(f"found_{n}") > 0, _matches(n, F.split("text", p, -1), F.col(f"found_{n}"))).otherwise(none)
        for n, p in enumerate(patterns)]).alias("matches"))


def _placed(marked: DataFrame) -> DataFrame:
    """A row per match: where it starts and ends, in characters, and its nearest words."""
    text = Window.partitionBy("row", "kind").orderBy("n")
    end = F.sum(F.col("gap") + F.coalesce(F.char_length("found"), F.lit(0))).over(text)
    return (marked.select("row", F.inline("matches"))
            .withColumns({"end": end.cast("int"), "head": F.lead("head").over(text)}).where("found is not null")
            .select("row", "kind", "found", (F.col("end") - F.char_length("found")).alias("start"), "end",
                    "tail", "head"))


def _mentions(placed: DataFrame) -> DataFrame:
    """Mentions without punctuation at their end, and the patterns around them."""
    def words(text: str) -> Column:
        return F.regexp_extract_all(F.lower(text), F.lit(_WORD), F.lit(0))

    bare = F.regexp_replace("found", "[^A-Za-z0-9]+$", "")
    rows = (placed.where(F.col("kind") == _MENTION)
            .select("row", "start", bare.alias("mention"), words("tail").alias("before"), words("head").alias("after"))
            .where("mention <> ''").withColumn("end", F.col("start") + F.char_length("mention")))
    last, first = F.get("before", F.size("before") - 1), F.get("after", F.lit(0))
    return rows.select("row", "start", "end", "mention", F.array_compact(F.array(
        F.concat(F.get("before", F.size("before") - 2), F.lit(" "), last, F.lit(" _")),
        F.concat(last, F.lit(" _ "), first))).alias("patterns"))


def _of_form(mention: str) -> Column:
    """The number of the kind that a mention shows by its form, or null."""
    tests = []
    for number, (kind, pattern) in enumerate(KINDS.items()):
        found = F.regexp_extract(mention, pattern, 0)
        tests.append(F.when((found != "") & _valid(kind, found), F.lit(number)))
    return F.coalesce(*tests)


def _reliable(mentions: DataFrame) -> DataFrame:
    """``mention`` and ``kind`` of those that no form covers but their patterns give away."""
    links = mentions.select("mention", F.explode("patterns").alias("pattern")).distinct()
    sizes = staged(links.groupBy("pattern").agg(F.count(F.lit(1)).alias("held")).where("held > 1"), "patterns")
    links = staged(links.join(sizes, "pattern"), "pattern-links")
    known = mentions.select("mention").distinct().withColumn("form", _of_form("mention"))
    shaped = F.array_compact(F.array(*[F.when(F.col("mention").rlike(shape), F.lit(n))
                                       for n, shape in enumerate(SHAPES.values())]))
    scores = staged(known.select("mention", F.col("form").isNotNull().alias("seed"), F.explode(
        F.when(F.col("form").isNotNull(), F.array("form")).otherwise(shaped)).alias("kind"))
        .withColumn("score", F.col("seed").cast("double")), "mention-scores")
    seeds, others = scores.where("seed"), scores.where("not seed").select("mention", "kind")
    for _ in range(ROUNDS):
        patterns = staged(
            links.join(scores.where("score > 0"), "mention").groupBy("pattern", "kind")
            .agg((F.sum("score") / F.first("held")).alias("trust"), F.count_if("seed").alias("seeds"))
            .where(F.col("seeds") >= SEEDS).drop("seeds"), "pattern-scores")
        found = staged(
            links.join(others, "mention").join(patterns, ["pattern", "kind"], "left").groupBy("mention", "kind")
            .agg(F.avg(F.coalesce("trust", F.lit(0.0))).alias("score")), "mention-scores")
        scores = seeds.unionByName(found.withColumn("seed", F.lit(False)))
    return (found.where(F.col("score") >= RELIABLE)
            .groupBy("mention").agg(F.max_by("kind", F.struct("score", -F.col("kind"))).alias("kind")))


def identifiers(documents: DataFrame) -> DataFrame:
    """The personal identifiers of every document.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored.
    Returns ``doc_id`` and ``spans``, an array of ``kind`` (its number in
    :data:`KINDS`), ``start``, ``end`` (characters; the end is exclusive) and
    ``by_form``, false for those found by their patterns.  Spans are sorted by
    kind, then start, and those found by patterns never overlap the others.  Null
    and empty texts have none.  Rows with one ``doc_id`` are separate documents.
    """
    marked = staged(_marked(documents), "identifier-matches")
    placed = staged(_placed(marked), "placed-matches")
    by_form = placed.where(F.coalesce(*[F.when(F.col("kind") == n, _valid(kind, F.col("found")))
                                        for n, kind in enumerate(KINDS)], F.lit(False)))
    mentions = staged(_mentions(placed), "mentions")
    unseen = staged(_reliable(mentions), "reliable-mentions")
    spans = (by_form.select("row", "kind", "start", "end", F.lit(True).alias("by_form"))
             .unionByName(mentions.join(unseen, "mention")
                          .select("row", "kind", "start", "end", F.lit(False).alias("by_form"))))
    before = Window.partitionBy("row").orderBy("start").rangeBetween(Window.unboundedPreceding, 0)
    after = Window.partitionBy("row").orderBy("start").rangeBetween(0, Window.unboundedFollowing)
    free = ((F.coalesce(F.max(F.when(F.col("by_form"), F.col("end"))).over(before), F.lit(0)) <= F.col("start"))
            & (F.coalesce(F.min(F.when(F.col("by_form"), F.col("start"))).over(after), F.col("end")) >= F.col("end")))
    kept = (spans.withColumn("free", free).where("by_form or free").groupBy("row")
            .agg(F.sort_array(F.collect_list(F.struct("kind", "start", "end", "by_form"))).alias("spans")))
    none = F.array().cast("array<struct<kind:int,start:int,end:int,by_form:boolean>>")
    return (marked.select("doc_id", "row").join(kept, "row", "left")
            .select("doc_id", F.coalesce("spans", none).alias("spans")))


def document_identifiers(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and places of the identifiers in every document of ``documents``."""
    found = identifiers(spark.read.parquet(os.path.join(tables, "documents.parquet")))
    by_form = F.filter("spans", lambda s: s["by_form"])
    names = F.array(*map(F.lit, KINDS))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])),
                            ",")

    def count(number: int) -> Column:
        # One parameter only: a filter passes the place in the array as a second one.
        return F.size(F.filter(by_form, lambda s: s["kind"] == number)).cast("long")

    counts = [count(n).alias(f"n_{kind}") for n, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, digest(listed(by_form)).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
