"""Mixing overlapping sources to target sizes with a min-cost flow.

Documents are summed up by membership pattern: the set of sources that have
them. Words flow from patterns to the quotas of their sources. The first use of
a pattern's words is free and each repetition costs more than the one before,
so nothing is repeated while unused words could serve instead. Documents are
then drawn from each pattern by a seeded hash until no unused document fits
what is left of its share.
"""

from __future__ import annotations

from collections import deque
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.hashing import seeded_hash
from larder.llm.tables import free_name, maybe_broadcast, written

#: A document is used at most this often.
MAX_USES = 2
#: Hash ranges in which a pattern's words are counted to find where its draw ends.
BUCKET_BITS = 12


def word_count(text: Column) -> Column:
    """Words separated by ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def share_out(total: float, weights: dict, caps: dict) -> dict:
    """Split ``total`` by weight; what a cap cuts off goes to the others by weight."""
    shares, open_, left = {}, dict(weights), float(total)
    while open_:
        unit = left / sum(open_.values())
        full = [k for k, w in open_.items() if w * unit > caps[k]]
        for k in full or list(open_):
            shares[k] = float(caps[k]) if full else open_[k] * unit
            left -= shares[k]
            del open_[k]
    return shares


def route_words(patterns: dict[tuple, int], quotas: dict, max_uses: int = MAX_USES) -> dict[tuple, dict]:
    """Words that each pattern gives to each of its sources: a maximal flow of least repetition cost.

    All words of one use cost the same and later uses cost more. So the flow is
    filled use by use: each round adds the patterns' words once more, and
    augmenting paths may pass words from one source's quota to another's.
    """
    flow = {p: dict.fromkeys(p, 0) for p in patterns}
    members = {s: [p for p in patterns if s in p] for s in quotas}
    open_quota = {s: int(round(q)) for s, q in quotas.items()}
    spare = dict.fromkeys(patterns, 0)
    for _ in range(max_uses):
        for p, words in patterns.items():
            spare[p] += words
        while True:
            came: dict = {p: None for p in patterns if spare[p] > 0}
            queue, end = deque(came), None
            while queue and end is None:
                node = queue.popleft()
                for step in node if node in flow else [p for p in members[node] if flow[p][node] > 0]:
                    if step not in came:
                        came[step] = node
                        queue.append(step)
                        if open_quota.get(step, 0) > 0:
                            end = step
                            break
            if end is None:
                break
            path = [end]
            while came[path[-1]] is not None:
                path.append(came[path[-1]])
            amount = min(spare[path[-1]], open_quota[end],
                         *(flow[b][a] for a, b in zip(path[1:], path) if b in flow))
            for a, b in zip(path[1:], path):
                if a in flow:
                    flow[a][b] += amount
                else:
                    flow[b][a] -= amount
            spare[path[-1]] -= amount
            open_quota[end] -= amount
    return flow


@dataclass
class Draw:
    """What a pattern gives: every document ``uses`` times, and some once more.

    Those are the documents that a step admits (up to a hash, with at most so many words) or whose hash is named.
    """

    uses: int
    steps: list[tuple[int, int]] = field(default_factory=list)
    named: list[int] = field(default_factory=list)


def _fitting(units: DataFrame, draws: dict[tuple, Draw], gaps: dict[tuple, int]) -> DataFrame:
    """The unused ``units`` of each pattern that have at most as many words as its gap."""
    limits = [(list(p), gap, draws[p].steps[-1][0] if draws[p].steps else None) for p, gap in gaps.items()]
    schema = f"pattern {units.schema['pattern'].dataType.simpleString()}, gap long, last long"
    return (units.join(F.broadcast(units.sparkSession.createDataFrame(limits, schema)), "pattern")
            .where("size > 0 and size <= gap and (last is null or draw > last)"))


def _draw_on(units: DataFrame, draws: dict[tuple, Draw], gaps: dict[tuple, int]) -> dict[tuple, int]:
    """Add a step to each pattern: what fits, by hash, up to the first that no longer does. Returns the gaps left.

    Sums over hash ranges tell where a step ends; only that range is ordered row by row.
    """
    fits = _fitting(units, draws, gaps).withColumn("bucket", F.shiftright("draw", 64 - BUCKET_BITS))
    order, running = Window.partitionBy("pattern").orderBy("bucket"), Window.partitionBy("pattern").orderBy("draw")
    ends = (fits.groupBy("pattern", "gap", "bucket").agg(F.sum("size").alias("words"))
            .withColumn("before", F.sum("words").over(order) - F.col("words"))
            .where("before <= gap and before + words > gap").select("pattern", "bucket", "before"))
    edge = fits.join(F.broadcast(ends), ["pattern", "bucket"]).withColumn("upto", F.col("before") + F.sum("size").over(running))
    found = edge.groupBy("pattern", "bucket", "before").agg(
        F.max(F.when(F.col("upto") <= F.col("gap"), F.struct("draw", "upto"))).alias("end")).collect()
    left = {}
    for pattern, bucket, before, end in found:
        p = tuple(pattern)
        # without a document of the last range, the step ends where that range begins
        draws[p].steps.append((end["draw"] if end else (bucket << 64 - BUCKET_BITS) - 1, gaps[p]))
        left[p] = gaps[p] - (end["upto"] if end else before)
    for p in gaps.keys() - left.keys():  # all that could fit do so together
        draws[p].steps.append(((1 << 63) - 1, gaps[p]))
    return left


def plan_draws(units: DataFrame, patterns: dict[tuple, int], wanted: dict[tuple, int]) -> dict[tuple, Draw]:
    """Find for each pattern the documents to use, until no unused one fits what is still wanted.

    ``units`` is a written table of ``pattern, draw, size`` without repeated
    draws. After a first draw by hash, the largest document that fits is added
    if it fills over half of the gap, else many may fit and the draw goes on. So
    each round at least halves the gap.
    """
    draws, gaps = {}, {}
    for p, words in wanted.items():
        uses, rest = divmod(words, patterns[p]) if patterns[p] else (0, 0)
        draws[p] = Draw(uses)
        if rest:
            gaps[p] = rest
    many = gaps
    while gaps:
        if many:
            gaps = {p: n for p, n in gaps.items() if p not in many} | _draw_on(units, draws, many)
        gaps, many = {p: n for p, n in gaps.items() if n}, {}
        largest = _fitting(units, draws, gaps).groupBy("pattern").agg(
            F.max(F.struct("size", "draw")).alias("largest")).collect() if gaps else []
        before, gaps = gaps, {}
        for pattern, (size, draw) in largest:
            p = tuple(pattern)
            gaps[p] = before[p]
            if 2 * size > before[p]:
                draws[p].named.append(draw)
                gaps[p] -= size
            else:
                many[p] = before[p]
    return draws


def mix_sources(docs: DataFrame, quotas, sources: Column, id_column: str = "doc_id", text_column: str = "text",
                seed: str = "mix", max_uses: int = MAX_USES) -> DataFrame:
    """``docs`` with how often the mix uses each document, so that each source reaches its quota.

    ``sources`` is an array column with the sources of a document (null is a
    source like any other). ``quotas(sizes)`` gets each source's words and
    returns the words wanted from it. Adds ``mix_pattern, mix_size, mix_uses``
    and ``mix_target``, the sum of the quotas of the document's sources; with
    underscores before them if ``docs`` has such columns. Rows that repeat an
    id and text are drawn together. What reaches the driver is one row for each
    membership pattern.
    """
    pattern, size, uses, target = (free_name(docs, f"mix_{x}") for x in ("pattern", "size", "uses", "target"))
    draw = seeded_hash(seed, id_column, text_column)
    # nulls can't be keys of a join or a map: each source is an array of none or one
    named = F.sort_array(F.array_distinct(F.transform(sources, lambda s: F.coalesce(F.concat(F.lit("="), s), F.lit("null")))))
    units = written(docs.select(named.alias("pattern"), draw.alias("draw"), word_count(F.col(text_column)).alias("size"))
                    .groupBy("pattern", "draw").agg(F.sum("size").alias("size"), F.count("*").alias("rows")), "sizes")
    patterns = {tuple(p): n for p, n in units.groupBy("pattern").agg(F.sum("size")).collect()}
    plain = {s: None if s == "null" else s[1:] for p in patterns for s in p}
    sizes = {s: sum(n for p, n in patterns.items() if s in p) for s in plain}
    quota = quotas({plain[s]: n for s, n in sizes.items()})
    flow = route_words(patterns, {s: quota[plain[s]] for s in sizes}, max_uses)
    draws = plan_draws(units, patterns, {p: sum(f.values()) for p, f in flow.items()})
    table = docs.sparkSession.createDataFrame(
        [(list(p), d.uses, d.steps, d.named, float(sum(quota[plain[s]] for s in p))) for p, d in draws.items()],
        f"{pattern} array<string>, whole long, steps array<struct<upto:long,most:long>>, named array<long>, {target} double")
    table = table.select(pattern, F.struct("whole", "steps", "named").alias(uses), target)
    place, together = free_name(docs, "mix_draw"), free_name(docs, "mix_together")
    repeated = maybe_broadcast(units.where("rows > 1 and size > 0").select(
        F.col("pattern").alias(pattern), F.col("draw").alias(place), F.col("size").alias(together)))
    words = F.coalesce(together, size)
    once_more = (F.exists(F.col(uses)["steps"], lambda s: (F.col(place) <= s["upto"]) & (words <= s["most"]))
                 | F.array_contains(F.col(uses)["named"], F.col(place)))
    return (docs.withColumn(pattern, named).withColumn(place, draw).join(F.broadcast(table), pattern)
            .join(repeated, [pattern, place], "left")
            .withColumn(size, word_count(F.col(text_column)))
            .withColumn(uses, F.col(uses)["whole"] + once_more.cast("long"))
            .select(*docs.columns, pattern, size, uses, target))


def draw_mix(docs: DataFrame, quotas, sources: Column, id_column: str = "doc_id", text_column: str = "text", seed: str = "mix",
             max_uses: int = MAX_USES) -> DataFrame:
    """Only the documents that :func:`mix_sources` uses, with the columns that it adds."""
    mixed = mix_sources(docs, quotas, sources, id_column, text_column, seed, max_uses)
    return mixed.where(F.col(mixed.columns[-2]) > 0)


def weighted_quotas(weights: tuple = (3, 1, 2), total_share: float = 1.5, max_uses: int = MAX_USES):
    """Quotas that share ``total_share`` of all words; sources by code point, null last, take the weights in turn."""

    def quotas(sizes: dict) -> dict:
        order = sorted(sizes, key=lambda s: (s is None, s or ""))
        weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
        return share_out(total_share * sum(sizes.values()), weight, {s: max_uses * n for s, n in sizes.items()})

    return quotas
