"""Repairing generated recipe text: titles, duplicate lines, sections, fallbacks.

All steps are column expressions over each generation's lines (``split``,
``filter``, ``array_distinct`` and an ``aggregate`` with a struct state that
walks the lines in order), so repair runs where the generations are read. The
small template table is attached as a scalar subquery, i.e. broadcast once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions import text as tx

# Photo-name keywords that keep "baking sheet" lines and suppress the
# filler fallback.
PROTECTED_KEYWORDS = ["turkey", "pork", "shrimp"]
BLOCKED_PHRASE = "baking sheet"
FILLER_PHRASES = ["baking sheet", "preheat oven"]
FALLBACK_PREFIX = "[SIMULATED]"
DEFAULT_TEMPLATE = "default"


def photo_name(image_path) -> Column:
    """Lower-cased last ``/`` part of the photo path; '' when null."""
    return F.lower(tx.file_name(image_path))


def _has_protected(name: Column) -> Column:
    cond = None
    for k in PROTECTED_KEYWORDS:
        c = F.instr(name, k) > 0
        cond = c if cond is None else (cond | c)
    return cond


def dedupe_lines(text, image_path) -> Column:
    """Non-blank lines in order, each kept once, without blocked filler lines."""
    name = photo_name(image_path)
    lines = F.split(F.coalesce(tx.col_of(text), F.lit("")), "\n", -1)
    kept = F.filter(lines, lambda l: ~tx.is_blank(l) & ~(
        (F.instr(F.lower(l), BLOCKED_PHRASE) > 0) & ~_has_protected(name)))
    return F.array_distinct(kept)


# Ingredient items on an ingredient line: a quoted item, or a run of word
# characters, spaces, commas and hyphens that ends before a comma or the end.
_W = r"[\p{L}\p{N}_]"
_BOUNDARY = rf"(?:(?<={_W})(?!{_W})|(?<!{_W})(?={_W}))"
INGREDIENT_ITEM = (r"'([^']*)'|" + _BOUNDARY
                   + r"([\p{L}\p{N}_\s\p{Z}\x{1C}-\x{1F}\x{85},\-]+)(?=" + tx.WS + r"*,|" + tx.WS + r"*\z)")


def ingredient_items(line) -> Column:
    """Items found on one ingredient line, empties skipped."""
    found = F.regexp_extract_all(tx.col_of(line), F.lit(INGREDIENT_ITEM), 0)
    items = F.transform(found, lambda m: F.when(
        m.startswith("'"), F.substring(m, F.lit(2), F.length(m) - 2)).otherwise(tx.strip_ws(m)))
    return F.filter(items, lambda x: x != F.lit(""))


def templates_list(templates: DataFrame) -> Column:
    """All templates as one sorted ``array<struct<priority, keyword, text>>`` value.

    It is a scalar subquery: Spark evaluates it once and ships the small
    result to every task, so callers attach it as a column.
    """
    return templates.agg(F.array_sort(F.collect_list(
        F.struct("priority", "keyword", "text")))).scalar()


def matching_template(tpl: Column, name: Column) -> Column:
    """Lowest-priority template whose keyword occurs in ``name`` (or null)."""
    return F.try_element_at(F.filter(tpl, lambda t: F.instr(name, t["keyword"]) > 0), F.lit(1))


def structure_text(text, image_path, tpl: Column) -> Column:
    """Re-render a generation as ``TITLE``, ``INGREDIENTS`` and ``INSTRUCTIONS`` lines."""
    name = photo_name(image_path)
    template = matching_template(tpl, name)
    first_line = F.split(template["text"], "\n", 2).getItem(0)
    start_title = F.coalesce(F.replace(first_line, F.lit("TITLE: "), F.lit("")), F.lit("Unknown"))
    state0 = F.struct(start_title.alias("title"), F.lit(0).alias("sec"),
                      F.array().cast("array<string>").alias("ings"),
                      F.array().cast("array<string>").alias("ins"))

    def step(acc, raw_line):
        line = tx.strip_ws(raw_line)
        is_title = line.startswith("TITLE:")
        is_ing = line.startswith("INGREDIENTS:")
        is_ins = line.startswith("INSTRUCTIONS:")
        new_title = F.when(is_title & (acc["title"] == "Unknown"),
                           tx.strip_ws(F.replace(line, F.lit("TITLE:"), F.lit("")))).otherwise(acc["title"])
        sec = F.when(is_title, acc["sec"]).when(is_ing, 1).when(is_ins, 2).otherwise(acc["sec"])
        plain = ~is_title & ~is_ing & ~is_ins & (line != F.lit(""))
        ings = F.when(~is_title & is_ing, F.concat(acc["ings"], ingredient_items(
            F.replace(line, F.lit("INGREDIENTS:"), F.lit(""))))).when(
            plain & (acc["sec"] == 1), F.concat(acc["ings"], ingredient_items(line))).otherwise(acc["ings"])
        ins = F.when(~is_title & ~is_ing & is_ins, F.concat(acc["ins"], F.array(tx.strip_ws(
            F.replace(line, F.lit("INSTRUCTIONS:"), F.lit("")))))).when(
            plain & (acc["sec"] == 2), F.concat(acc["ins"], F.array(line))).otherwise(acc["ins"])
        return F.struct(new_title.alias("title"), sec.alias("sec"), ings.alias("ings"), ins.alias("ins"))

    walked = F.aggregate(dedupe_lines(text, image_path), state0, step)
    ings = F.array_distinct(walked["ings"])
    ing_text = F.when(F.size(ings) > 0, F.array_join(ings, ", ")).otherwise(F.lit("None"))
    ins_text = F.when(F.size(walked["ins"]) > 0, F.array_join(
        F.filter(walked["ins"], lambda x: x != F.lit("")), " ")).otherwise(F.lit("None"))
    return F.concat(F.lit("TITLE: "), walked["title"], F.lit("\nINGREDIENTS: "), ing_text,
                    F.lit("\nINSTRUCTIONS: "), ins_text)


def enforce_titles(generations: DataFrame) -> DataFrame:
    """``(generation_id, text)`` with a title line ensured on successful rows."""
    return generations.select("generation_id", tx.enforce_title("text", "image_path", "error").alias("text"))


def dedupe_generation_lines(generations: DataFrame) -> DataFrame:
    return generations.select("generation_id", dedupe_lines("text", "image_path").alias("lines"))


def structure_recipes(generations: DataFrame, templates: DataFrame) -> DataFrame:
    """``(generation_id, text)`` in the fixed three-line format."""
    with_tpl = generations.withColumn("_tpl", templates_list(templates))
    return with_tpl.select("generation_id", structure_text("text", "image_path", F.col("_tpl")).alias("text"))


def apply_fallbacks(generations: DataFrame, templates: DataFrame) -> DataFrame:
    """Structured output, or a flagged keyword template for failed or filler output."""
    generations = generations.withColumn("_tpl", templates_list(templates))
    tpl = F.col("_tpl")
    name = photo_name("image_path")
    processed = structure_text("text", "image_path", tpl)
    lowered = F.lower(processed)
    filler = None
    for phrase in FILLER_PHRASES:
        c = F.instr(lowered, phrase) > 0
        filler = c if filler is None else (filler | c)
    fallback = F.col("error").isNotNull() | (filler & ~_has_protected(name))
    default = F.try_element_at(F.filter(tpl, lambda t: t["keyword"] == DEFAULT_TEMPLATE), F.lit(1))
    template = F.coalesce(matching_template(tpl, name), default)
    canned = F.concat(F.lit(FALLBACK_PREFIX + "\n"), template["text"])
    return generations.select(
        "generation_id", "run_id",
        F.when(fallback, canned).otherwise(processed).alias("output"),
        fallback.alias("is_fallback"))
