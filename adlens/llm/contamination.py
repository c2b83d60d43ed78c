"""Documents that contain benchmark questions, also with other numbers, names or units.

Texts are brought to a template: numbers, units after numbers, and names
inside sentences become typed slots. A document and a question share a passage
where they have a run of template words in common. Runs that are mostly slots
would match by chance, so they must agree word for word. Where values differ,
one name or unit in the question always has the same counterpart in the
passage; runs that contradict this do not count. Numbers are free, as one
number can play several roles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.llm.scratch import small_side

WINDOW = 8  # template words in a run
SLOTS = 3  # of them, slots at most: runs with fewer other words must agree word for word
BROADCAST_ROWS = 2_000_000  # benchmark runs up to here (at 8 bytes each) are sent to every executor
# Units of length, mass, volume, time, speed, temperature, money and data that may follow a number.
UNITS = (
    "mm cm m km in inch inches ft foot feet yd yard yards mile miles mg g kg lb lbs oz ounce ounces pound pounds ton tons "
    "ml l litre litres liter liters gallon gallons ms s sec second seconds min minute minutes h hour hours day days week weeks "
    "month months year years mph kmh c f k degree degrees percent dollar dollars euro euros cent cents kb mb gb tb"
).split()
MARK = "\x01"  # starts a slot: mark, type letter, value
NAME = r"\p{Lu}(?<=[^.!?:|\s]\s\p{Lu})\p{Ll}+"
NUMBER = r"\d(?<![\p{L}\p{N}]\d)[\d.,]*(?<=\d)"
UNIT = rf"({MARK}n[\d.,]+\s*)({'|'.join(sorted(UNITS, key=len, reverse=True))})(?![\p{{L}}\p{{N}}])"
GAP = rf"(?:[^\p{{L}}\p{{N}}{MARK}.,]|[.,](?!\p{{N}}))+"

RUNS = "array<struct<place: int, most: int, run: bigint, plain: bigint, slots: array<string>>>"


def template_words(text: Column) -> Column:
    """The words of ``text`` without case and punctuation; a slot is a mark, the letter of its type and its value."""
    marked = F.regexp_replace(F.translate(text, MARK, " "), NAME, f"{MARK}p$0")
    marked = F.regexp_replace(F.lower(marked), NUMBER, f"{MARK}n$0")
    marked = F.regexp_replace(marked, UNIT, f"$1 {MARK}u$2")
    return F.filter(F.split(marked, GAP), lambda word: word != "")


def template_runs(texts: DataFrame, key: str, sizes: list[Column], literal: int) -> DataFrame:
    """(key, place, run, slots) of each run of template words, for each length in ``sizes``; ``texts`` has key and words.

    ``run`` is the hash of the template words, ``slots`` the values in the
    slots. With fewer than ``literal`` words besides the slots, ``run`` is the
    hash of the words as they stand, and ``slots`` is empty.
    """
    is_slot = lambda word: word.startswith(MARK)
    # filters on the arrays, and those that a plain explode adds, would compute the words again for each use
    hashed = texts.select(
        key, "words",
        F.transform("words", lambda w: F.xxhash64(F.when(is_slot(w), F.substring(w, 1, 2)).otherwise(w))).alias("hashes"),
        F.transform("words", lambda w: F.xxhash64(F.when(is_slot(w), F.lower(F.substring(w, 3, 1 << 30))).otherwise(w))).alias("plain"),
        F.exists("words", is_slot).alias("any"),
    )
    none = F.array().cast("array<string>")

    def runs(size: Column) -> Column:
        held = lambda i: F.when(F.col("any"), F.filter(F.slice("words", i, size), is_slot)).otherwise(none)
        run = lambda i: F.struct(
            i.alias("place"), (size - literal).alias("most"), F.xxhash64(F.slice("hashes", i, size)).alias("run"),
            F.xxhash64(F.slice("plain", i, size)).alias("plain"), held(i).alias("slots"),
        )
        return F.when((size > 0) & (F.size("words") >= size), F.transform(F.sequence(F.lit(1), F.size("words") - size + 1), run)).otherwise(F.array().cast(RUNS))

    placed = hashed.select(key, F.explode_outer(F.concat(*map(runs, sizes))).alias("at"))
    few = F.size("at.slots") <= F.col("at.most")
    return placed.select(key, "at.place", F.when(few, F.col("at.run")).otherwise(F.col("at.plain")).alias("run"), F.when(few, F.col("at.slots")).otherwise(none).alias("slots")).where("run is not null")


def contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, slots: int = SLOTS) -> DataFrame:
    """(doc_id, item_id, n_runs, changed) for each document and benchmark item that share a passage.

    ``n_runs`` counts the shared runs of ``window`` template words in the
    longest passage, ``changed`` tells whether any value in its slots differs.
    An item of fewer words is one run as a whole. Texts without words, and
    null ones, match nothing. Repeated rows count once; rows without an id are
    left out, as nothing could be traced back to them.
    """
    asked = benchmark.where("item_id is not null and text is not null").select("item_id", "text").distinct()
    # inside a document, a question's first word can look like a name
    inside = F.slice(template_words(F.concat(F.lit("a "), "text")), 2, 1 << 30)
    asked = asked.select("item_id", F.explode(F.array(template_words(F.col("text")), inside)).alias("words"))
    size = F.least(F.size("words"), F.lit(window))
    sizes = [row[0] for row in asked.select(size).distinct().collect()]
    items = template_runs(asked, "item_id", [size], window - slots).distinct()
    items = items.withColumnsRenamed({"place": "item_place", "slots": "item_slots"})
    keys = small_side(items.select("run").distinct(), BROADCAST_ROWS)
    words = docs.where("doc_id is not null").select("doc_id", template_words(F.coalesce("text", F.lit(""))).alias("words"))
    found = template_runs(words, "doc_id", [F.lit(n) for n in sorted(sizes) or [window]], window - slots).join(keys, "run", "left_semi")
    pairs = found.join(items, "run").select(
        "doc_id", "item_id", (F.col("place") - F.col("item_place")).alias("shift"), "place",
        F.arrays_zip(F.col("item_slots").alias("asked"), F.col("slots").alias("given")).alias("values"),
    ).distinct()
    # every run gives one row at least, so that passages without slots are counted too
    differs = F.exists("values", lambda value: value.asked != value.given)
    values = pairs.select("doc_id", "item_id", "shift", "place", differs.alias("differs"), F.explode_outer("values").alias("value"))
    use = F.when(F.col("differs") & ~F.col("value.asked").startswith(f"{MARK}n"), F.struct("place", "value.given"))
    by_value = values.groupBy("doc_id", "item_id", "shift", "value.asked").agg(
        F.collect_set("place").alias("places"), F.collect_set(F.when(F.col("differs"), F.col("place"))).alias("changed"),
        F.min(use).alias("first"), F.collect_set(use).alias("uses"),
    )
    against = F.transform(F.filter("uses", lambda use: use.given != F.col("first.given")), lambda use: use.place)
    all_of = lambda places: F.flatten(F.collect_list(places))
    passages = by_value.groupBy("doc_id", "item_id", "shift").agg(all_of("places").alias("places"), all_of("changed").alias("changed"), all_of(against).alias("against"))
    passages = passages.select(
        "doc_id", "item_id", F.size(F.array_except("places", "against")).alias("n_runs"), (F.size(F.array_except("changed", "against")) > 0).alias("changed")
    )
    best = F.max(F.struct("n_runs", "changed")).alias("best")
    return passages.where("n_runs > 0").groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.n_runs", "best.changed")
