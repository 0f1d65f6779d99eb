import ast

from pyspark.sql import functions as F

from larder.functions import text as tx
from larder.plans import catalog as pc
from conftest import recipes_frame


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("out")).first()["out"]


def test_parse_ingredients_golden(spark):
    cases = {
        "['2 cups flour', '1/2 teaspoon salt', '3 cloves garlic, minced', '2 eggs']":
            ["[2 cups flour", "salt", "s garlic", "2 eggs]"],
        "1 cup Sugar, divided, 1 1/2 cups milk, 1 lb. beef, 2 large": ["sugar", "1 1/2 cups milk", ". beef"],
        "1 cup chopped, salt, salt": ["salt", "salt"],
        " Salt , ,  PEPPER\t": ["salt", "pepper"],
    }
    for text, expected in cases.items():
        assert one(spark, tx.parse_ingredients, text) == expected
    assert one(spark, tx.parse_ingredients, None) == []


def test_cooking_times_golden(spark):
    # Made-up instructions and difficulties.
    df = recipes_frame(spark, [
        (1, "a", "x", "Mix well. Bake 20 minutes. Rest 1 hour.", "i", "Medium"),
        (2, "b", "x", "Simmer 1.5 hours.", "i", "easy"),
        (3, "c", "x", "Bake 10-15 minutes", "i", "Expert"),
        (4, "d", "x", "", "i", "HARD"),
        (5, "e", "x", None, "i", " hard"),
        (6, "f", "x", "Set a 30-minute timer.", "i", None),
    ])
    got = {r.recipe_id: (r.prep_minutes, r.cook_minutes, r.total_minutes)
           for r in pc.estimate_times(df).collect()}
    assert got == {1: (6, 80, 106), 2: (5, 300, 315), 3: (5, 15, 30), 4: (5, 0, 35),
                   5: (5, 0, 15), 6: (5, 0, 15)}


def test_image_keys_and_titles(spark):
    assert one(spark, tx.image_key, "beef-pie") == "beef-pie"
    assert one(spark, tx.image_key, "Lamb-Chop.JPG") == "lamb-chop"
    assert one(spark, tx.image_key, "Crème Brûlée #2.PNG") == "crème_brûlée_2"
    # The extension is removed before trimming, so a padded name keeps it.
    assert one(spark, tx.image_key, " Crème Brûlée #2.png ") == "crème_brûlée_2png"
    path = "/photos/red-wine_stew.jpg"
    title = spark.createDataFrame([(path, "Boil.", None)], "p string, t string, e string").select(
        tx.enforce_title("t", "p", "e").alias("o")).first()["o"]
    assert title == "TITLE: Red-Wine Stew\nBoil."
    kept = spark.createDataFrame([(path, "  TITLE: X", None), (path, "Boil.", "boom")],
                                 "p string, t string, e string").select(
        tx.enforce_title("t", "p", "e").alias("o")).collect()
    assert [r.o for r in kept] == ["  TITLE: X", "Boil."]


def test_clean_and_length_filter(spark):
    df = recipes_frame(spark, [
        (1, "a", "½ cup sugar!!, é-clair (2)", "Mix\t\tthen\n\nbake ", "i"),
        (2, "b", "0123456789", "x" * 21, "i"),
        (3, "c", "01234567890", "x" * 20, "i"),
        (4, "d", "01234567890", "x" * 21, "i"),
    ])
    cleaned = {r.recipe_id: r for r in pc.cat.clean_text(df).collect()}
    assert cleaned[1].Cleaned_Ingredients == "½ cup sugar, é-clair 2"
    assert cleaned[1].Instructions == "Mix then bake "
    kept = [r.recipe_id for r in pc.cat.filter_min_length(pc.cat.clean_text(df)).collect()]
    assert kept == [4]


def test_placeholders(spark):
    df = recipes_frame(spark, [(1, None, "", None, "i")])
    row = pc.cat.fill_placeholders(df).first()
    assert (row.Title, row.Ingredients, row.Instructions) == ("No title available", "", "No instructions available")


def _python_decode(raw):
    if raw is None:
        return None
    s = raw.strip()
    if not s.startswith("["):
        return None
    try:
        value = ast.literal_eval(s)
    except (ValueError, SyntaxError):
        return None
    if isinstance(value, list) and all(isinstance(x, str) for x in value):
        return value
    return None


def test_decode_list_literals_match_python(spark, sf001):
    # Made-up ingredient texts covering escapes, quote styles and non-lists.
    samples = ["['a', \"b's\"]", "['\\xa0salt', 'caf\\u00e9']", "[]", "['x',]",
               "plain, text", "['a', 3]", "['back\\\\slash']", "  ['pad']  ", "['tab\\there']",
               "['unknown \\d escape']", "[,]", None]
    df = spark.createDataFrame([(s,) for s in samples], "v string")
    got = df.select(tx.decode_list_literal("v").alias("d")).collect()
    for s, row in zip(samples, got):
        expected = _python_decode(s)
        assert (row.d.items if row.d.decoded else None) == expected, s
    # Adjacent literals without a comma are not a list of separate items.
    glued = spark.createDataFrame([("['a' 'b']",)], "v string").select(tx.decode_list_literal("v").alias("d"))
    assert glued.first().d.decoded is False
    rows = pc.decode_ingredient_lists_query(spark, sf001).collect()
    for r in rows:
        assert (list(r["items"]) if r.decoded else None) == _python_decode(r.raw)
