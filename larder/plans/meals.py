"""Meal-plan jobs: score fixed candidate plans and search random plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import nutrition
from larder.plans.catalog import CATALOG_CTE, MACRO_COLUMNS, read_catalog, write_text_report
from larder.sources.tables import load


def score_meal_plans_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nutrition.score_meal_plans(read_catalog(spark, tables_dir, MACRO_COLUMNS), load(spark, tables_dir, "macro_requests"))


def meal_plan_report(catalog: DataFrame, requests: DataFrame, attempts: int = 5000) -> DataFrame:
    return nutrition.plan_vs_target(nutrition.search_meal_plans(catalog, requests, attempts))


def meal_plan_report_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return meal_plan_report(read_catalog(spark, tables_dir, MACRO_COLUMNS), load(spark, tables_dir, "macro_requests"))


def write_meal_plan_report(spark: SparkSession, tables_dir: str, out_path: str) -> None:
    """Job: search plans for every target request and write the comparison lines."""
    rows = meal_plan_report_query(spark, tables_dir)
    lines = rows.select("request_id", "macro", F.format_string(
        "request %d attempt %d recipes %s: %s total %d target %d diff %d (%d%% %s)", "request_id",
        "attempt", F.array_join(F.col("recipe_ids").cast("array<string>"), ","), "macro", "total",
        "target", "diff", "pct", "direction").alias("line"))
    write_text_report(lines, out_path, ["request_id", "macro"])


def plan_lines(rows: DataFrame) -> DataFrame:
    """The planner's printed comparison: eleven text lines for each request.

    ``rows`` is a meal-plan report. A line gives a total beside its target, or
    the difference and by how many percent the plan is over or under.
    """
    plans = rows.groupBy("request_id").agg(F.first("recipe_ids").alias("recipe_ids"), F.map_from_entries(F.collect_list(
        F.struct("macro", F.struct("total", "target", "diff", "pct", "direction")))).alias("m"))
    totals, differences = [], []
    for macro in nutrition.MACROS:
        value, unit = F.col("m")[macro], "kcal" if macro == "calories" else "g"
        label = f"  {macro.capitalize() + ':':<10}"
        totals.append(F.format_string(f"{label}%d / %d {unit}", value["total"], F.coalesce(value["target"], F.lit(0))))
        differences.append(F.format_string(f"{label}%d {unit} (%d%% %s)", value["diff"], value["pct"], value["direction"]))
    lines = F.array(F.lit("📊 Totals vs Targets:"), *totals, F.lit(""), F.lit("🔍 Differences:"), *differences)
    return plans.select("request_id", F.posexplode(lines).alias("line_no", "line"), "recipe_ids").withColumn(
        "line_no", F.col("line_no") + 1)


def plan_lines_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan_lines(meal_plan_report_query(spark, tables_dir))


# Expected-result SQL (DuckDB): consecutive plans of four nutrition rows against every request.


def _macro_sql(col: str, name: str) -> str:
    return f"CASE WHEN {col} IS NULL OR isnan({col}) THEN 0.0 ELSE {col} END AS {name}"


def _gap_sql(total: str, target: str) -> str:
    return f"(abs({total} - {target}) / CAST(greatest(1, {target}) AS DOUBLE) * 100.0)"


PLAN_SCORES_SQL = f"""WITH {CATALOG_CTE},
nut AS (SELECT recipe_id, {_macro_sql('Calories', 'calories')}, {_macro_sql('Protein', 'protein')},
               {_macro_sql('Carbs', 'carbs')}, {_macro_sql('Fat', 'fat')}
        FROM catalog WHERE source_file = 'recipes_nutrition.csv'),
pos AS (SELECT *, CAST(floor((row_number() OVER (ORDER BY recipe_id) - 1) / 4) + 1 AS INTEGER) AS plan FROM nut),
plans AS (SELECT plan, CAST(count(*) AS INTEGER) AS n_recipes, sum(calories) AS calories, sum(protein) AS protein,
                 sum(carbs) AS carbs, sum(fat) AS fat FROM pos GROUP BY plan),
req AS (SELECT request_id, coalesce(calories, 0) AS tc, coalesce(protein, 0) AS tp, coalesce(carbs, 0) AS tcb,
               coalesce(fat, 0) AS tf FROM macro_requests)
SELECT request_id, plan, n_recipes, calories, protein, carbs, fat,
  3.0 * {_gap_sql('calories', 'tc')} + 2.0 * {_gap_sql('protein', 'tp')} + 1.0 * {_gap_sql('carbs', 'tcb')}
  + 1.0 * {_gap_sql('fat', 'tf')} AS score
FROM plans, req"""
