"""Removal of boilerplate lines that many different sites repeat."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.tables import free_name, maybe_broadcast, written

#: A line on this many sites is boilerplate.
MIN_SITES = 10
#: Sketches of 2 ** 10 registers err by about 3%; lines within this share of the limit are counted exactly.
SKETCH_BITS, NEAR = 10, 0.15
WHITE_SPACE = " \t\n\v\f\r"


def _fingerprint(value: Column) -> Column:
    """128 bits, as two hashes of different seeds."""
    return F.struct(F.xxhash64(value).alias("a"), F.xxhash64(F.lit(1), value).alias("b"))


def boilerplate_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """The lines found on at least ``min_sites`` sites, from rows of ``line, site, id``.

    Each line gets a HyperLogLog sketch of its sites. Tasks merge their
    sketches, so a very common line costs one small row per task. Only lines
    whose estimate is near the limit are counted exactly. Returns ``line,
    keeper`` with the smallest id that has the line.
    """
    spread = written(
        lines.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"),
                                  F.min("id").alias("keeper"))
        .where(F.col("sites") >= min_sites * (1 - NEAR)), "line-spread")
    sure = F.col("sites") > min_sites * (1 + NEAR)
    near = maybe_broadcast(spread.where(~sure).select("line", "keeper"))
    exact = lines.join(near, "line").groupBy("line", "keeper").agg(F.count_distinct("site").alias("sites"))
    return spread.where(sure).select("line", "keeper").union(
        exact.where(F.col("sites") >= min_sites).select("line", "keeper"))


def remove_boilerplate(docs: DataFrame, min_sites: int = MIN_SITES, id_column: str = "doc_id",
                       text_column: str = "text", site_column: str = "source") -> DataFrame:
    """``docs`` without the lines that at least ``min_sites`` sites share.

    The row with the smallest id keeps such a line, so no content leaves the
    corpus. ASCII white space around a line doesn't count, and blank lines always
    stay. No row is dropped: one whose lines all go has an empty text. A null
    text stays null; null sites count as one site; rows without an id keep a
    line only if no row with it has one; rows that repeat in id and text are
    treated alike. All columns are returned as they were but for the text.
    """
    key, cut = free_name(docs, "row_key"), free_name(docs, "cut_lines")
    identity = F.struct(F.xxhash64(id_column, text_column).alias("a"),
                        F.xxhash64(F.lit(1), F.col(id_column), F.col(text_column)).alias("b"))
    pieces = F.split(text_column, "\n")
    # two steps: beside an explode, Spark would hash the whole text again for each of its lines
    lines = (docs.select(identity.alias("row"), F.col(id_column).alias("id"),
                         F.xxhash64(F.coalesce(F.col(site_column), F.lit(""))).alias("site"),
                         F.transform(pieces, lambda line: F.btrim(line, F.lit(WHITE_SPACE))).alias("lines"))
             .select("row", "id", "site", F.posexplode("lines").alias("at", "words"))
             .where("words != ''").select("row", "id", "site", "at", _fingerprint(F.col("words")).alias("line")))
    common = maybe_broadcast(written(boilerplate_lines(lines.select("line", "site", "id"), min_sites), "boilerplate"))
    cuts = (lines.join(common, "line").where("id > keeper or (id is null and keeper is not null)")
            .groupBy("row").agg(F.sort_array(F.collect_set("at")).alias("at")))
    # for each line up to the last cut, whether it stays
    stays = F.flatten(F.zip_with(F.concat(F.array(F.lit(-1)), "at"), "at", lambda before, here: F.when(
        here.isNotNull(), F.concat(F.array_repeat(F.lit(True), here - before - 1), F.array(F.lit(False)))).otherwise(
        F.array().cast("array<boolean>"))))
    cuts = maybe_broadcast(written(cuts.select(F.col("row").alias(key), stays.alias(cut)), "cut-lines"))
    kept = F.array_join(F.filter(pieces, lambda line, at: F.coalesce(F.get(F.col(cut), at), F.lit(True))), "\n")
    cleaned = F.when(F.col(cut).isNull(), F.col(text_column)).otherwise(kept)
    return docs.withColumn(key, identity).join(cuts, key, "left").withColumn(text_column, cleaned).select(docs.columns)
