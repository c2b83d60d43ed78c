"""Secrets in every version of every document, each distinct text scanned once per rule version.

Texts are addressed by their SHA-256. A ledger keeps what each rule version
found in each text, so that a later run scans only texts and rule versions
not yet in it, and findings are joined back to every document, path or
revision that holds the text.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.llm.scratch import save


@dataclass(frozen=True)
class Rule:
    """A pattern for one kind of secret. Shorter matches than ``least`` characters, in ``group`` of the match, are dropped."""

    kind: str
    version: int
    pattern: str
    least: int
    group: int = 0


RULES = (
    Rule("assign", 1, r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, 2),
    Rule("access", 1, r"AKIA[A-Z0-9]+", 18),
    Rule("hex", 1, r"[0-9a-f]{16,}", 16),
)
SPAN = "struct<start:int,end:int>"
BLOCK = 256  # items handled at a time, so that lists do not grow, and texts are not cut, one item after another


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _in_blocks(items: Column) -> Column:
    return F.transform(F.sequence(F.lit(0), F.floor((F.size(items) - 1) / BLOCK).cast("int")), lambda i: F.slice(items, i * BLOCK + 1, BLOCK))


def _walk(items: Column, step: Callable[[Column, Column], tuple[Column, Column]]) -> Column:
    """Go along ``items``, which is not empty, from place 0: ``step`` gets the place and an item, and returns the next place and a span or null.

    Returns the last ``at`` and all spans as ``found``. Time grows with the
    number of items, up to millions.
    """
    state = lambda at, found: F.struct(at.alias("at"), found.alias("found"))

    def one(done: Column, item: Column) -> Column:
        at, span = step(done["at"], item)
        return state(at, F.concat(done["found"], F.array(span.cast(SPAN))))

    def block(done: Column, own: Column) -> Column:
        walked = F.aggregate(own, state(done["at"], F.array().cast(f"array<{SPAN}>")), one)
        return _with(walked, lambda end: state(end["at"], F.concat(done["found"], F.array(end["found"]))))

    whole = _with(items, lambda held: F.aggregate(_in_blocks(held), state(F.lit(0), F.array().cast(f"array<array<{SPAN}>>")), block))
    return _with(whole, lambda end: state(end["at"], F.array_compact(F.flatten(end["found"]))))


def spans_of(text: Column, rule: Rule) -> Column:
    """Start and end, in characters, of the leftmost matches that do not overlap; then short ones are dropped.

    The text between matches and the matches themselves alternate, so their
    lengths add up to the places.
    """
    pattern = F.lit(rule.pattern)
    gaps, whole = F.split(text, rule.pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0))
    part = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else whole

    def step(at: Column, item: Column) -> tuple[Column, Column]:
        start = at + F.length(item.gap)
        end = start + F.coalesce(F.length(item.match), F.lit(0))
        return end, F.when(F.length(item.part) >= rule.least, F.struct(start.alias("start"), end.alias("end")))

    walked = _walk(F.arrays_zip(gaps.alias("gap"), whole.alias("match"), part.alias("part")), step)
    return F.when(text.rlike(rule.pattern), walked.found).otherwise(F.array().cast(f"array<{SPAN}>"))


def scan(versions: DataFrame, rules: tuple[Rule, ...] = RULES, ledger: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Scan the texts of ``versions`` (column text) that ``ledger`` does not hold yet.

    Returns the versions without text but with a column ``blob``, the address
    of their text, and the ledger rows (blob, kind, version, spans) of the
    texts scanned now, stored in the shared folder: append them to the ledger.
    A null text counts as empty, and an empty text has no findings. Equal
    texts are scanned once, however many versions hold them.
    """
    text = F.coalesce("text", F.lit(""))
    addressed = versions.select(F.sha2(text, 256).alias("blob"), text.alias("text"))
    pending = F.array(*[F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version")) for r in rules])
    if ledger is not None:
        seen = ledger.groupBy("blob").agg(F.collect_set(F.struct("kind", "version")).alias("seen"))
        addressed = addressed.join(seen, "blob", "left").where(F.size(F.array_except(pending, F.coalesce("seen", F.array().cast("array<struct<kind:string,version:int>>")))) > 0)
    else:
        addressed = addressed.withColumn("seen", F.lit(None).cast("array<struct<kind:string,version:int>>"))
    blobs = addressed.dropDuplicates(["blob"])
    due = [F.coalesce(~F.array_contains("seen", F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version"))), F.lit(True)) for r in rules]
    found = F.array(*[
        F.when(is_due, F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version"), spans_of(F.col("text"), r).alias("spans")))
        for r, is_due in zip(rules, due)
    ])
    fresh, _ = save(blobs.select("blob", F.inline(F.array_compact(found))), "secrets")
    return versions.withColumn("blob", F.sha2(text, 256)).drop("text"), fresh


def find_secrets(versions: DataFrame, rules: tuple[Rule, ...] = RULES, ledger: DataFrame | None = None) -> DataFrame:
    """``versions`` without text, with ``blob`` and ``found``: all (start, order, kind, end), by place and order of ``rules``.

    Findings come from this scan and from ``ledger``, if given, for the rule
    versions in ``rules``. Every row of ``versions`` is returned, with an
    empty list if its text holds nothing; older columns of these two names are
    replaced.
    """
    held, fresh = scan(versions, rules, ledger)
    known = fresh if ledger is None else fresh.unionByName(ledger.select(fresh.columns)).dropDuplicates(["blob", "kind", "version"])
    order = F.create_map(*[F.lit(x) for i, r in enumerate(rules) for x in (f"{r.kind}/{r.version}", i)])
    rows = known.withColumn("order", order[F.concat_ws("/", "kind", "version")]).where("order is not null")
    rows = rows.select("blob", "kind", "order", F.inline("spans")).groupBy("blob").agg(
        F.array_sort(F.collect_list(F.struct("start", "order", "kind", "end"))).alias("found")
    )
    return held.drop("found").join(rows, "blob", "left").withColumn("found", F.coalesce("found", F.array().cast("array<struct<start:int,order:int,kind:string,end:int>>")))


def redact(text: Column, found: Column, mark: str = "[secret]") -> Column:
    """``text`` with ``mark`` in place of each secret; overlapping ones become one mark."""
    # what stays before each mark
    before = _walk(found, lambda at, span: (F.greatest(at, span.end), F.when(span.start >= at, F.struct(at.alias("start"), span.start.alias("end")))))

    def pieces(block: Column) -> Column:
        first = block[0].start
        part = F.substring(text, first + 1, F.element_at(block, -1).end - first)
        return _with(part, lambda own: F.array_join(F.transform(block, lambda gap: F.concat(F.substring(own, gap.start - first + 1, gap.end - gap.start), F.lit(mark))), ""))

    joined = _with(before, lambda walked: F.concat(
        F.array_join(F.transform(_in_blocks(walked.found), pieces), ""), F.substring(text, walked["at"] + 1, F.length(text))))
    return F.when(F.size(found) > 0, joined).otherwise(text)
