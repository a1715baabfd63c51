"""Personal data in texts, and terms that give it away.

Patterns find e-mail addresses, IP addresses, card and phone numbers. From the
documents that hold a find, the operator learns which words disclose the entity: the pointwise mutual information of word and entity, as a share of what
naming the entity itself would tell. Words above the threshold are marked too,
wherever they stand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermig.llm.steps import documents, row_key, sent_if_small, stored, text_or_empty, without

# The kinds in the order in which finds of the same start are listed. Each pattern
# starts only where a run of its first characters starts (or the last find ended),
# and never steps back, so that long runs cost no more than their length.
KINDS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TERM = "term"
CONTEXT_CHARS = 80
# A word discloses an entity when it tells this share of what the entity's name
# would, judged from at least so many different passages.
DISCLOSURE = 0.8
MIN_PASSAGES = 3
SPAN = "array<struct<start:bigint,kind_no:int,end:bigint,kind:string,value:string>>"


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)))
    if kind == "phone":
        return F.length(digits).between(10, 15)
    if kind == "card":
        def weight(total: Column, place: Column) -> Column:
            digit = F.substring(digits, -place, F.lit(1)).cast("int") * (2 - place % 2)
            return total + F.when(digit > 9, digit - 9).otherwise(digit)

        luhn = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), weight) % 10 == 0
        return F.when(F.length(digits).between(14, 19), luhn).otherwise(False)
    return F.lit(True)


def _spans(text: Column, pattern: Column, kind: str, number: int) -> Column:
    """All leftmost matches that don't overlap, with code points from 0, the end left out."""
    found, gaps = F.regexp_extract_all(text, pattern, F.lit(0)), F.split(text, pattern, -1)
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(SPAN).alias("spans"))

    def add(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["value"])
        span = F.struct(begin.alias("start"), F.lit(number).alias("kind_no"), end.alias("end"), F.lit(kind).alias("kind"),
                        pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).cast(SPAN).alias("spans"))

    pairs = F.zip_with(found, F.slice(gaps, F.lit(1), F.size(found)),
                       lambda value, gap: F.struct(value.alias("value"), gap.alias("gap")))
    return F.aggregate(pairs, start, add)["spans"]


def personal_spans(text: Column) -> Column:
    """Valid finds of every kind, by start, then kind."""
    none = F.array().cast(SPAN)
    by_kind = []
    for number, (kind, pattern) in enumerate(KINDS.items()):
        spans = F.filter(_spans(text, F.lit(pattern), kind, number), lambda s: _valid(kind, s["value"]))
        by_kind.append(F.when(text.contains("@") if kind == "email" else text.rlike("[0-9]"), spans).otherwise(none))
    return F.array_sort(F.concat(*by_kind))


def _words(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}{3,}"), F.lit(0)))


def disclosing_terms(docs: DataFrame, found: DataFrame, share: float = DISCLOSURE, passages: int = MIN_PASSAGES) -> DataFrame:
    """``key`` of each document and the disclosing ``term`` it holds.

    ``found`` has ``key`` and ``around``: the entities of a document, each with the
    words near it. Copies of one passage count as one piece of evidence, and so do
    near copies of a document for words further away.
    """
    total = float(docs.count())
    named = F.array_distinct(F.transform("around", lambda a: a["entity"]))
    entities = (found.select(F.explode(named).alias("entity")).groupBy("entity").agg(F.count("*").alias("entity_docs"))
                .where((F.col("entity_docs") >= passages) & (F.col("entity_docs") < total)))
    near = (found.select("key", F.inline("around")).join(sent_if_small(entities), "entity").groupBy("key", "entity", "entity_docs")
            .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("words")))).alias("near")))
    near = sent_if_small(near, 20_000)  # its rows hold lists of words
    # A word in more documents than this tells too little, even if it stands in all documents of the entity.
    most = F.pow("entity_docs", F.lit(share)) * F.pow(F.lit(total), F.lit(1 - share)) * (1 + 1e-9)
    limit = near.agg(F.max(most)).first()[0] or 0.0

    words = docs.select("key", F.explode(_words(F.col("text"))).alias("term"))
    counts = sent_if_small(words.groupBy("term").agg(F.count("*").alias("term_docs")).where(F.col("term_docs").between(passages, limit)))
    sketch = F.array_min(F.transform("words", lambda w: F.xxhash64(w)))
    holders = docs.join(near.select("key").distinct(), "key", "left_semi").select("key", _words(F.col("text")).alias("words"))
    rare = holders.select("key", sketch.alias("sketch"), F.explode("words").alias("term")).join(counts, "term")
    evidence = F.when(F.array_contains("near", F.col("term")), F.xxhash64("near")).otherwise(F.col("sketch"))
    pairs = (rare.join(near, "key").where(F.col("term_docs") <= most)
             .groupBy("entity", "term", "entity_docs", "term_docs", evidence.alias("evidence")).agg(F.count("*").alias("docs"))
             .groupBy("entity", "term", "entity_docs", "term_docs").agg(F.sum("docs").alias("both"), F.count("*").alias("passages")))
    tells = F.log(F.col("both") * total / (F.col("entity_docs") * F.col("term_docs")))
    telling = pairs.where((F.col("passages") >= passages) & (tells >= share * F.log(total / F.col("entity_docs"))))
    return words.join(sent_if_small(telling.select("term").distinct()), "term", "left_semi")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       share: float = DISCLOSURE, passages: int = MIN_PASSAGES) -> DataFrame:
    """``id_col``, ``key`` and ``spans`` of every document: start, end, kind and value of all finds.

    Null counts as an empty text, which has no spans. Disclosing terms have kind
    ``term`` and never overlap the finds of the patterns. Repeated rows get the
    same spans. An empty table gives no rows.
    """
    text = text_or_empty(text_col)
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text")).withColumn("key", row_key("id", "text"))
    spans = personal_spans(F.col("text"))

    def around(span: Column) -> Column:
        begin = F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0))
        before = F.substring(F.col("text"), begin + 1, span["start"] - begin)
        after = F.substring(F.col("text"), span["end"] + 1, F.lit(CONTEXT_CHARS))
        return F.struct(F.concat_ws(":", span["kind"], span["value"]).alias("entity"),
                        F.array_sort(_words(F.concat_ws(" ", before, after))).alias("words"))

    found = stored(rows.withColumn("spans", spans).select("id", "key", "spans", F.transform("spans", around).alias("around")))
    terms = disclosing_terms(rows.select("key", "text"), found.where(F.size("spans") > 0), share, passages)
    terms = sent_if_small(terms.groupBy("key").agg(F.collect_set("term").alias("terms")))
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join(F.array_sort("terms"), "|"), F.lit(r")(?!\p{L})"))
    marked = rows.join(terms, "key").select(
        "key", _spans(F.col("text"), pattern, TERM, len(KINDS)).alias("more"))
    marked = marked.groupBy("key").agg(F.first("more").alias("more"))
    apart = F.filter("more", lambda term: ~F.exists("spans", lambda s: (s["start"] < term["end"]) & (term["start"] < s["end"])))
    every = F.when(F.col("more").isNull(), F.col("spans")).otherwise(F.array_sort(F.concat("spans", apart)))
    return found.join(marked, "key", "left").select(F.col("id").alias(id_col), "key", every.alias("spans"))


def redact(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in brackets; of overlapping spans the first counts."""
    def cut(state: Column, span: Column) -> Column:
        before = F.substring(text, (state["at"] + 1).cast("int"), (span["start"] - state["at"]).cast("int"))
        done = F.struct(span["end"].alias("at"), F.concat(state["out"], before, F.lit("["), F.upper(span["kind"]), F.lit("]")).alias("out"))
        return F.when(span["start"] >= state["at"], done).otherwise(state)

    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("out"))
    return F.aggregate(spans, start, cut, lambda s: F.concat(s["out"], F.substring(text, (s["at"] + 1).cast("int"), F.length(text))))


def sanitise(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             share: float = DISCLOSURE, passages: int = MIN_PASSAGES) -> DataFrame:
    """``docs`` with personal data and disclosing terms in the text generalised to their kind. Null texts become empty."""
    spans = find_personal_data(docs, id_col, text_col, share, passages).where(F.size("spans") > 0)
    spans = sent_if_small(spans.groupBy("key").agg(F.first("spans").alias("spans")))
    rows = docs.select(F.struct(*without(docs, text_col)).alias("doc"), text_or_empty(text_col).alias("text"), F.col(id_col).alias("id"))
    joined = rows.withColumn("key", row_key("id", "text")).join(spans, "key", "left")
    clean = F.when(F.col("spans").isNull(), F.col("text")).otherwise(redact(F.col("text"), F.col("spans")))
    return joined.select("doc.*", clean.alias(text_col)).select(*[f"`{c}`" for c in docs.columns])


def document_personal_data(spark, tables_dir: str) -> DataFrame:
    """Personal data and disclosing terms in all documents."""
    found = find_personal_data(documents(spark, tables_dir, "doc_id", "text"))
    base = F.filter("spans", lambda s: s["kind"] != TERM)

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
