"""Spelling variants: words that one inserted, deleted or replaced letter turns into each other.

Comparing all words with all others does not scale, so words meet through
their rare pairs of letters, the grams. A word's prefix is its three rarest
grams. Three grams always hold two that do not overlap; the rarest such two
are the word's pivots. One edit spoils at most one pivot, and of two near words
one has an unspoiled pivot in the other's prefix. There the pivot has the same
place, counted from the side where nothing was edited, and most of the text
around it is the same: these limits form the key on which pivots and prefixes
are joined.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.llm.scratch import large_side, remove, save, small_side

RUN = "[A-Za-zÀ-ÿ]+"
PREFIX = 3  # rarest grams of a word that other words' pivots are looked up in
KNOWN_GRAMS = 1_000_000  # up to so many different grams are broadcast with their counts
GRAM = "struct<n:bigint,gram:string,at:int>"


def words(docs: DataFrame) -> DataFrame:
    """(doc_id, word) for each run of letters in the whole texts of ``docs``; only A-Z are lower-cased. Null texts have none."""
    text = F.translate("text", ascii_uppercase, ascii_lowercase)
    return docs.select("doc_id", F.explode(F.regexp_extract_all(text, F.lit(RUN), F.lit(0))).alias("word"))


def spelling_groups(occurrences: DataFrame, least_length: int = 5, least_count: int = 3, factor: int = 2) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each word of ``occurrences``, which has a row for each time a word occurs.

    Words need ``least_length`` letters, at least five, and ``least_count``
    occurrences (n). A word's form is its most frequent near word (of equal
    ones the first in order), if that occurs at least ``factor`` times as
    often; otherwise null. The root is reached by following forms to the last,
    and is the word itself if it has none. Null words are left out.
    """
    if least_length < PREFIX + 2 or factor < 2:
        raise ValueError("words need at least five letters, and forms at least twice the count")
    counted = occurrences.where(F.char_length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
    counts, _ = save(counted.where(F.col("n") >= least_count), "words")
    near = _near_words(counts).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("n_other")).alias("n"), "other")).alias("best"))
    judged = counts.join(large_side(near), "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(-F.col("best.n") >= factor * F.col("n"), F.col("best")).alias("best"))
    forms, _ = save(judged.select("word", F.col("best.other").alias("form"), "n", "n_near", (-F.col("best.n")).alias("form_n")), "forms")
    roots = _roots(forms.where("form is not null").select("word", F.col("form").alias("root")))
    return forms.join(large_side(roots), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _pivots(prefix: Column) -> Column:
    """The two grams of ``prefix`` (in order of place) that do not overlap and are rarest together, as (n, first, second).

    Goes through the grams once and keeps the rarest gram so far, the rarest
    one without the last, and the best pair: the last gram may overlap the
    next one, the one before it cannot.
    """
    none = F.lit(None).cast(GRAM)
    start = F.struct(none.alias("rarest"), none.alias("earlier"), F.lit(-1).alias("last"), F.lit(None).cast(f"struct<n:bigint,first:{GRAM},second:{GRAM}>").alias("pair"))

    def step(state: Column, gram: Column) -> Column:
        free = F.when(gram["at"] - state["last"] >= 2, state["rarest"]).otherwise(state["earlier"])
        pair = F.when(free.isNotNull(), F.struct((free["n"] + gram["n"]).alias("n"), free.alias("first"), gram.alias("second")))
        return F.struct(F.least(state["rarest"], gram).alias("rarest"), state["rarest"].alias("earlier"), gram["at"].alias("last"), F.least(state["pair"], pair).alias("pair"))

    return F.aggregate(prefix, start, step, lambda state: state["pair"])


def _view(at: str, backwards: bool = False) -> Column:
    """A word and the place of one of its grams, both as they are or both counted from the end."""
    text, place = ("reverse(word)", f"length - {at}") if backwards else ("word", at)
    return F.struct(F.lit(backwards).alias("backwards"), F.expr(text).alias("text"), F.expr(place).alias("at"))


def _keys(longer: str) -> Column:
    """Two keys of a view, one of which it shares with every word that one edit behind its gram leads to.

    Either the edit is more than two letters behind the gram, so the text up to
    there is the same; or the text up to the gram and all behind those letters
    is. The latter starts earlier by as much as the other word is ``longer``.
    """
    far = F.expr("left(view.text, view.at + 3)")
    near = F.expr(f"concat(left(view.text, view.at + 1), ' ', substring(view.text, view.at + 4 - {longer}))")
    return F.explode(F.transform(F.array(far, near), lambda text: F.struct(F.col("view.backwards").alias("backwards"), text.alias("text")))).alias("key")


def _near_words(counts: DataFrame) -> DataFrame:
    """(word, other, n_other) for all pairs of words one edit apart, in both directions."""
    places = F.sequence(F.lit(1), F.char_length("word") - 1)
    grams = counts.select("word", "n", F.explode(places).alias("at")).withColumn("gram", F.expr("substring(word, at, 2)"))
    seen = grams.groupBy("gram").agg(F.count("*").alias("seen"))
    ranked = grams.join(small_side(seen, KNOWN_GRAMS), "gram").groupBy("word", "n").agg(F.array_sort(F.collect_list(F.struct(F.col("seen").alias("n"), "gram", "at"))).alias("grams"))
    by_place = F.array_sort(F.transform(F.slice("grams", 1, PREFIX), lambda g: F.struct(g["at"].alias("place"), g.alias("gram"))))
    last = F.col("grams")[PREFIX - 1]
    # a gram that is repeated counts as a whole
    prefix = F.filter("grams", lambda g: F.struct(g["n"], g["gram"]) <= F.struct(last["n"], last["gram"]))
    ranked, path = save(ranked.select("word", "n", F.char_length("word").alias("length"), _pivots(F.transform(by_place, lambda g: g["gram"])).alias("pivots"), F.transform(prefix, lambda g: g["at"]).alias("places")), "grams")

    # what follows the first pivot can differ, or what precedes the second, which follows it in the reversed word
    asked = ranked.select("word", "n", "length", F.explode(F.array(_view("pivots.first.at"), _view("pivots.second.at", True))).alias("view"))
    asked = asked.select("*", F.explode(F.expr("sequence(-1, 1)")).alias("longer")).select("word", "n", (F.col("length") + F.col("longer")).alias("length"), _keys("longer"))
    held = ranked.select("word", "n", "length", F.explode("places").alias("at")).select("*", F.explode(F.array(_view("at"), _view("at", True))).alias("view"))
    held = held.select(F.col("word").alias("other"), F.col("n").alias("n_other"), "length", _keys("0"))
    found = asked.join(large_side(held), ["key", "length"]).where((F.col("word") != F.col("other")) & (F.levenshtein("word", "other", 1) == 1))
    both = found.select("word", "other", "n_other").union(found.select("other", "word", "n"))
    pairs, _ = save(both.distinct(), "near-words")
    remove(counts.sparkSession, path)
    return pairs


def _roots(links: DataFrame) -> DataFrame:
    """(word, root) with every root followed to the last; each pass doubles the steps taken."""
    roots, path = save(links, "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved, moved_path = save(roots.join(large_side(further), "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        remove(links.sparkSession, path)
        if moved.where("moved").isEmpty():
            return moved.select("word", "root")
        roots, path = moved.select("word", "root"), moved_path
