"""Finding benchmark items in documents, numbers and names changed or not.

Texts are brought to templates: numbers, units and names become typed
placeholders, everything else is lower-cased. Runs of ``WINDOW`` template words
are hashed and joined with those of the benchmark. A document that covers most
of an item's windows is a candidate, and its placeholders must then fill the
item's consistently: where the item repeats a value, the document must repeat
its own. Everything is DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from outlierscope.llm.frames import documents, id_and_text, written

WINDOW = 5
COVERAGE = 0.8
CONSISTENCY = 0.8
BROADCAST_WINDOWS = 1_000_000  # hashes of benchmark windows, about 16 MB

# units of measure and currency
UNITS = ("kg", "g", "mg", "lb", "lbs", "oz", "km", "m", "cm", "mm", "mi", "ft", "l", "ml", "s", "ms", "min", "h",
         "hours", "minutes", "seconds", "days", "weeks", "months", "years", "meters", "metres", "miles", "feet",
         "inches", "pounds", "grams", "liters", "litres", "dollars", "euros", "cents", "percent", "mph", "usd", "eur")
# words that are capitalised at the start of a sentence, but are no names
STARTERS = ("A", "After", "All", "An", "And", "At", "Before", "But", "By", "Each", "Every", "Find", "For", "From", "Given", "He", "Her", "His",
            "How", "I", "If", "In", "It", "Its", "Let", "No", "Of", "On", "One", "She", "So", "Some", "That", "The", "Their", "Then", "There",
            "These", "They", "This", "To", "Two", "Was", "We", "What", "When", "Where", "Which", "While", "Who", "Why", "With", "You")
# a capitalised word but for those; a regex reads one letter and looks back, as most letters are small
NAME = rf"\p{{Lu}}(?<!\p{{L}}.)(?<!(?=(?:{'|'.join(STARTERS)})(?!\p{{L}})).)\p{{L}}*"
IN_NUMBER = r"(?<=\d)[.,](?=\d)"  # as in 1,200 and 2.5
UNIT = rf"(?<=\d) ?({'|'.join(UNITS)})\b"  # a unit after a number
BETWEEN = r"[\s.,;:!?()\[\]{}<>\"'|/*=_-]+"
DIGITS = tuple("0123456789")


def _words(text: str) -> Column:
    """The lower-case words of a text; names lead with @ and units with &."""
    marked = F.lower(F.regexp_replace(F.regexp_replace(F.coalesce(text, F.lit("")), IN_NUMBER, ""), NAME, "@$0"))
    return F.array_remove(F.split(F.regexp_replace(marked, UNIT, " &$1"), BETWEEN), "")


def _template_hash(word: Column) -> Column:
    """Hash of a template word: for a value, of its type alone."""
    first = F.substring(word, 1, 1)
    return F.xxhash64(F.when(first.isin(*DIGITS), "#").when(first.isin("@", "&"), first).otherwise(word))


def _windows(words: str, size: int, word_hash: Callable[[Column], Column] = _template_hash) -> Column:
    """The hash of every run of ``size`` template words, in order."""
    def combine(hashes: Column) -> Column:
        return F.transform(
            F.slice(hashes, 1, F.greatest(F.size(hashes) - (size - 1), F.lit(0))),
            lambda h, i: F.xxhash64(h, *[F.element_at(hashes, i + (k + 1)) for k in range(1, size)]))

    # a one-element array names the hashes, so that they are computed once
    return F.flatten(F.transform(F.array(F.transform(words, word_hash)), combine))


def _placed_windows(rows: DataFrame, key: str, size: int, name: str) -> DataFrame:
    """``key``, ``hash`` and, as ``name``_words and ``name``_place, the words of every window and where it starts."""
    return (rows.withColumn("words", _words("text"))
            .select(key, "words", F.posexplode(_windows("words", size)).alias("place", "hash"))
            .select(key, "hash", F.slice("words", F.col("place") + 1, size).alias(f"{name}_words"),
                    F.col("place").alias(f"{name}_place")))


def contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, coverage: float = COVERAGE,
                 consistency: float = CONSISTENCY) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds: ``doc_id, item_id, coverage, consistency``.

    ``coverage`` is the share of the item's distinct template windows found in
    the document; ``consistency`` the share of the placeholder values it repeats
    that the document replaces by one value throughout an occurrence of the item (1 for
    an item that repeats none). Several occurrences may each have their own values.
    Items of fewer than ``window`` words are too short for templates and match word
    for word; null and empty texts match nothing. Rows that repeat a
    doc_id count as one document, and equal items are each reported. Other
    columns are ignored. An empty table on either side gives no pairs.
    """
    docs = id_and_text(docs)
    items = benchmark.select("item_id", F.col("text").cast("string").alias("text")).where("item_id is not null").distinct()
    item_windows = written(_placed_windows(items, "item_id", window, "item"), "item-windows")
    keys = item_windows.select("hash", "item_id").distinct()
    small = keys.count() <= BROADCAST_WINDOWS
    sized = (lambda df: F.broadcast(df)) if small else (lambda df: df)

    # explode_outer: with explode, the optimiser first filters on the size of the array and so builds it twice
    doc_windows = docs.withColumn("words", _words("text")).select("doc_id", F.explode_outer(_windows("words", window)).alias("hash"))
    found = doc_windows.join(sized(keys), "hash").groupBy("doc_id", "item_id").agg(F.countDistinct("hash").alias("n"))
    sizes = keys.groupBy("item_id").agg(F.count("*").alias("of"))
    candidates = written(found.join(sizes, "item_id").withColumn("coverage", F.col("n") / F.col("of"))
                         .where(F.col("coverage") >= coverage).select("doc_id", "item_id", "coverage"), "candidates")

    # the values in the placeholders, in the candidates alone
    held = docs.join(candidates.select("doc_id").distinct(), "doc_id", "left_semi")
    doc_values = _placed_windows(held, "doc_id", window, "doc")
    fits = _consistency(doc_values.join(candidates.select("doc_id", "item_id"), "doc_id").join(item_windows, ["item_id", "hash"]))
    found = (candidates.join(fits, ["doc_id", "item_id"], "left").withColumn("consistency", F.coalesce("consistency", F.lit(1.0)))
             .where(F.col("consistency") >= consistency).select("doc_id", "item_id", "coverage", "consistency"))
    short = items.withColumn("words", _words("text")).where(F.size("words").between(1, window - 1))
    sizes = [row[0] for row in short.select(F.size("words")).distinct().collect()]
    return found.unionByName(_held_exactly(docs, short, sizes)) if sizes else found


def _held_exactly(docs: DataFrame, items: DataFrame, sizes: list[int]) -> DataFrame:
    """Pairs of a document and a short item, of one of ``sizes`` words, whose words stand in it one after the other."""
    pairs = None
    for size in sizes:
        runs = [rows.withColumn("words", _words("text")).select(key, F.explode_outer(_windows("words", size, lambda w: F.xxhash64(w))).alias("hash"))
                for rows, key in ((docs, "doc_id"), (items.where(F.size("words") == size), "item_id"))]
        found = runs[0].join(runs[1], "hash").select("doc_id", "item_id").distinct()
        pairs = found if pairs is None else pairs.union(found)
    return pairs.withColumns({"coverage": F.lit(1.0), "consistency": F.lit(1.0)})


def _consistency(matches: DataFrame) -> DataFrame:
    """``doc_id, item_id, consistency`` from all equal windows of a document and an item, where the item's have placeholders."""
    pair = ["doc_id", "item_id"]
    # an item that repeats a phrase matches in several places: the one in line with most other windows counts
    shift = F.col("doc_place") - F.col("item_place")
    in_line = F.count("*").over(Window.partitionBy(*pair, "shift"))
    best = F.row_number().over(Window.partitionBy(*pair, "doc_place").orderBy(F.desc("in_line"), "item_place"))
    placed = (matches.withColumn("shift", shift).withColumn("in_line", in_line).withColumn("best", best)
              .where(F.col("best") == 1))
    # a further occurrence starts where the item's windows start again; words put in between do not start one
    in_order = Window.partitionBy(*pair).orderBy("doc_place")
    again = (F.col("item_place") <= F.lag("item_place").over(in_order)).cast("int")
    words = (placed.withColumn("again", F.coalesce(again, F.lit(0))).withColumn("occurrence", F.sum("again").over(in_order))
             .select(*pair, "occurrence", "item_place", F.posexplode(F.arrays_zip("item_words", "doc_words")).alias("i", "v"))
             .select(*pair, "occurrence", (F.col("item_place") + F.col("i")).alias("place"),
                     F.col("v.item_words").alias("value"), F.col("v.doc_words").alias("other"))
             .where(F.substring("value", 1, 1).isin("@", "&", *DIGITS)).distinct())
    # a value counts as replaced by one other where that one stands in most of its places
    votes = words.groupBy(*pair, "occurrence", "value", "other").count()
    most = votes.groupBy(*pair, "occurrence", "value").agg((F.max("count") / F.sum("count")).alias("most"), F.sum("count").alias("places"))
    # a value that the item has once cannot disagree with itself
    repeated = F.when(F.col("places") > 1, (F.col("most") > 0.5).cast("double"))
    each = most.groupBy(*pair, "occurrence").agg(F.coalesce(F.avg(repeated), F.lit(1.0)).alias("share"), F.count("*").alias("values"))
    # the occurrence with the most values speaks for the document, as a fragment has few to disagree on
    return each.groupBy(*pair).agg(F.max(F.struct("values", "share"))["share"].alias("consistency"))


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns as they are, that hold no benchmark item; those without a doc_id stay."""
    return docs.join(contaminated(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti")


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents that hold a benchmark item, with the item."""
    return contaminated(documents(spark, sf_dir), spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet"))
