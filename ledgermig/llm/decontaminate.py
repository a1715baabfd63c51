"""Benchmark questions in documents, re-worded parameters included.

Texts become templates: numbers, units and names turn into typed slots. Windows
of the templates are hashed and joined, and a question counts as leaked when
most of its windows turn up in a document. Where slots are involved, each changed
value of the question must stand for one value of the document and the other way
round, as it does when only the parameters were changed. Windows with other
changes don't count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermig.llm.steps import documents, row_key, sent_if_small, stored, text_or_empty, without

WINDOW = 5
# Words of a window that must not be slots.
MIN_WORDS = 3
# Share of a question's windows that makes a leak.
LEAKED = 0.5
NAME, NUMBER, UNIT, POINT = "\x01", "\x02", "\x03", "\x04"
UNITS = ("km|m|cm|mm|miles?|mi|feet|ft|inch(?:es)?|kg|g|mg|tons?|lbs?|pounds?|oz|l|ml|lit(?:re|er)s?|gallons?|"
         "hours?|hrs?|h|minutes?|mins?|seconds?|secs?|s|days?|weeks?|months?|years?|dollars?|euros?|cents?|percent|degrees?")


def template(text: Column, names: bool = True, values: bool = False) -> Column:
    """The words of ``text`` in lower case, with slots for numbers, units and names
    (capitalised words inside a sentence). Without ``names``, names stay words, at the
    same places. ``values`` keeps in each slot what it stands for."""
    whole, unit = ("$0", "$1") if values else ("", "")
    text = F.regexp_replace(text, r"[\s\p{Z}]+", " ")
    text = F.regexp_replace(text, r"(?<=[0-9])[.,](?=[0-9])", POINT)
    if names:
        text = F.regexp_replace(text, r"(?<=[\p{Ll}0-9][,;]?[\x20])\p{Lu}\p{Ll}+", NAME + whole)
    text = F.regexp_replace(text, rf"(?i)(?<=[0-9])[\x20]?({UNITS})(?![\p{{L}}0-9])", f" {UNIT}{unit}")
    text = F.regexp_replace(text, rf"[0-9][0-9{POINT}]*", f" {NUMBER}{whole} ")
    return F.regexp_extract_all(F.lower(text), F.lit(rf"[\p{{L}}\p{{M}}0-9{NAME}-{POINT}]+"), F.lit(0))


def window(form: str, at: Column, size: Column) -> Column:
    """Hash of the words from ``at`` on. Equal words in different forms have different hashes."""
    return F.xxhash64(F.slice(form, at + 1, size), F.lit(form))


def windows(form: str, size: int) -> Column:
    """Hash of every window of ``size`` words in this form; a shorter text has none."""
    at = F.sequence(F.lit(0), F.size(form) - size)
    return F.when(F.size(form) >= size, F.transform(at, lambda i: window(form, i, F.lit(size))))


def item_places(items: DataFrame) -> DataFrame:
    """``items`` with the ``size`` of their windows and, for each form, the places of windows with enough
    words beside slots. Only an item that has none keeps all its windows, in exact form."""
    size, none = F.least(F.size("named"), F.lit(WINDOW)), F.array().cast("array<int>")

    def places(form: str) -> Column:
        return F.filter("every", lambda at: F.size(F.filter(F.slice(form, at + 1, size), lambda w: w >= "\x05"))
                        >= F.least(size, F.lit(MIN_WORDS)))

    every = F.when(size > 0, F.sequence(F.lit(0), F.size("named") - size)).otherwise(none)
    items = items.withColumn("size", size).withColumn("every", every)
    items = items.withColumn("typed_at", places("typed")).withColumn("named_at", places("named"))
    return items.withColumn("exact_at", F.when(F.size("named_at") == 0, F.col("every")).otherwise(none))


def rarest_places(item_windows: DataFrame, items: DataFrame, share: float) -> DataFrame:
    """``item_key`` and ``item_at`` of as many places of each item, those of the windows that the fewest
    items have, that a document holding ``share`` of the item's windows holds one of them."""
    items_with = item_windows.groupBy("window").agg(F.count("*").alias("items"))
    order = F.array_sort(F.collect_list(F.struct("items", "item_at")))["item_at"].alias("order")
    places = (item_windows.join(items_with, "window").groupBy("item_key", "item_at").agg(F.max("items").alias("items"))
              .groupBy("item_key").agg(order).join(items.select("item_key", "typed_at"), "item_key"))

    def enough(of: Column) -> Column:
        return F.slice(of, F.lit(1), (F.size(of) - F.ceil(F.size(of) * share) + 1).cast("int"))

    return places.select("item_key", F.explode(F.array_union(
        enough(F.col("order")), enough(F.array_intersect("order", "typed_at")))).alias("item_at"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text", share: float = LEAKED) -> DataFrame:
    """One row per document and benchmark item it holds: ``id``, ``item``,
    ``share`` of the item's windows found, ``reworded`` (slot values differ) and the row's ``key``.

    Null and empty texts hold nothing and leak nowhere. An item shorter than a
    window is one window of its own length. An item of little but slots is found
    only with the same values. Repeated rows are reported once.
    """
    rows = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text")).withColumn("key", row_key("id", "text"))
    items = benchmark.select(F.col(item_col).alias("item"), text_or_empty(item_text_col).alias("text")).distinct()
    # Names may be changed, or be written in small or capital letters only, which hides that they are names.
    forms = {"typed": template(F.col("text")), "named": template(F.col("text"), names=False),
             "exact": template(F.col("text"), names=False, values=True)}
    items = stored(item_places(items.withColumns(forms)).withColumn("item_key", row_key("item", "text")))

    def hashed(form: str, places: Column) -> Column:
        def slotted(at: Column) -> Column:
            return (F.lit(form) != "exact") & F.exists(F.slice(form, at + 1, F.col("size")), lambda w: w < "\x05")

        return F.transform(places, lambda at: F.struct(F.lit(form).alias("form"), at.alias("item_at"), window(
            form, at, F.col("size")).alias("window"), slotted(at).alias("slotted")))

    with_names = F.filter("typed_at", lambda at: F.slice("typed", at + 1, F.col("size")) != F.slice("named", at + 1, F.col("size")))
    item_windows = stored(items.select("item_key", "size", F.inline(F.concat(
        hashed("typed", with_names), hashed("named", F.col("named_at")), hashed("exact", F.col("exact_at"))))))
    # Documents are cut into the forms and sizes that the items have.
    cuts = [F.when(F.col("typed") != F.col("named"), windows(form, size)) if form == "typed" else windows(form, size)
            for form, size in sorted(item_windows.select("form", "size").distinct().collect())]

    def cut(texts: DataFrame) -> DataFrame:
        return (texts.select("key", *[words.alias(form) for form, words in forms.items()])
                .select("key", F.explode(F.array(*cuts or [F.lit(None).cast("array<bigint>")])).alias("windows"))
                .select("key", F.posexplode("windows").alias("at", "window")))

    # A sentence that many items have would match each of them in every document with it. So the
    # windows that few items have decide first which items a document may hold.
    probes = item_windows.join(rarest_places(item_windows, items, share), ["item_key", "item_at"]).select("window", "item_key")
    pairs = stored(cut(rows).join(sent_if_small(probes.distinct()), "window").select("key", "item_key").distinct())
    met = (cut(rows.join(sent_if_small(pairs.select("key").distinct()), "key"))
           .join(pairs.join(item_windows, "item_key"), ["key", "window"]))
    runs = stored(met.groupBy("key", "item_key", (F.col("at") - F.col("item_at")).alias("shift"))
                  .agg(F.collect_set("item_at").alias("places"), F.max("slotted").alias("slotted")))
    sizes = items.select("item_key", "typed_at", (F.size("named_at") + F.size("exact_at")).alias("all"))

    def leaked(of: DataFrame) -> DataFrame:
        found = F.array_distinct(F.flatten(F.collect_list("places"))).alias("found")
        # Where names were changed, only the windows with enough other words can be found.
        best = F.greatest(F.size("found") / F.col("all"),
                          F.try_divide(F.size(F.array_intersect("found", "typed_at")), F.size("typed_at")))
        return (of.groupBy("key", "item_key").agg(found, F.max("changed").alias("reworded"))
                .join(sizes, "item_key").withColumn("share", best).where(F.col("share") >= share))

    likely = stored(leaked(runs.withColumn("changed", F.lit(False))).select("key", "item_key"))
    runs = stored(runs.join(likely, ["key", "item_key"]))
    valued = rows.join(sent_if_small(runs.where("slotted").select("key").distinct()), "key").select("key", forms["exact"].alias("doc_words"))
    valued = valued.groupBy("key").agg(F.first("doc_words").alias("doc_words"))

    def slots(at: Column) -> Column:
        def pair(a: Column, b: Column) -> Column:
            return F.when(a < "\x05", F.struct(*[F.translate(w, NAME + NUMBER + UNIT, "").alias(n) for w, n in ((a, "a"), (b, "b"))]))

        return F.filter(F.zip_with(F.slice("item_words", at + 1, F.lit(WINDOW)),
                                   F.slice("doc_words", at + F.col("shift") + 1, F.lit(WINDOW)), pair), lambda p: p.isNotNull())

    # A value that stayed the same fits in any case: its window was copied as it is.
    changed = F.filter("pairs", lambda p: p["a"] != p["b"])
    crossed = F.filter("changed_pairs", lambda p: F.exists("pairs", lambda q: (p["a"] == q["a"]) != (p["b"] == q["b"])))
    checked = (runs.where("slotted").join(valued, "key")
               .join(items.select("item_key", template(F.col("text"), values=True).alias("item_words")), "item_key")
               .withColumn("pairs", F.array_distinct(F.flatten(F.transform("places", slots))))
               .withColumn("changed_pairs", changed).withColumn("crossed", crossed)
               .select("key", "item_key", F.filter("places", lambda at: ~F.arrays_overlap(slots(at), "crossed")).alias("places"),
                       (F.size("changed_pairs") > 0).alias("changed"))
               .where(F.size("places") > 0))
    plain = runs.where("not slotted").select("key", "item_key", "places", F.lit(False).alias("changed"))
    return (leaked(checked.unionByName(plain))
            .select(F.col("key.id").alias("id"), F.col("item_key.id").alias("item"), "share", "reworded", "key"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without those that hold a benchmark item."""
    leaks = sent_if_small(find_leaks(docs, benchmark, id_col, text_col).select("key").distinct())
    rows = docs.select(F.struct(*without(docs)).alias("doc"), F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    return rows.withColumn("key", row_key("id", "text")).join(leaks, "key", "left_anti").select("doc.*")


def document_leaks(spark, tables_dir: str) -> DataFrame:
    """Benchmark items found in all documents."""
    benchmark = spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet")
    return find_leaks(documents(spark, tables_dir, "doc_id", "text"), benchmark).select(
        F.col("id").alias("doc_id"), F.col("item").alias("item_id"), "share", "reworded")
