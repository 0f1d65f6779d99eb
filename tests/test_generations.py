import pytest

from larder.operators import generations as gen


def templates(spark):
    # Made-up canned recipe texts, one per keyword.
    rows = [(1, "turkey", "TITLE: Roast Turkey\nINGREDIENTS: turkey\nINSTRUCTIONS: Roast."),
            (2, "pork", "TITLE: Pulled Pork\nINGREDIENTS: pork\nINSTRUCTIONS: Braise."),
            (3, "shrimp", "TITLE: Shrimp Curry\nINGREDIENTS: shrimp\nINSTRUCTIONS: Simmer."),
            (4, "default", "TITLE: Grilled Chicken\nINGREDIENTS: chicken\nINSTRUCTIONS: Grill.")]
    return spark.createDataFrame(rows, "priority int, keyword string, text string")


def generations(spark, rows):
    # Made-up generated recipe texts for the test.
    return spark.createDataFrame(
        [(i, "run", 1, path, text, err, None) for i, (path, text, err) in enumerate(rows)],
        "generation_id long, run_id string, recipe_id long, image_path string, text string, error string, "
        "created_at timestamp")


def test_structure_golden(spark):
    text = ("TITLE: A\nTITLE: B\nINGREDIENTS: ['salt', 'oil', 'salt']\nINSTRUCTIONS: Boil.\nStir.\nStir.\n"
            "Use a baking sheet.")
    df = generations(spark, [("/x/pasta.jpg", text, None), ("/x/pasta.jpg", "", None),
                             ("/x/pork.jpg", "TITLE: Mine\nINGREDIENTS: a, b\nINSTRUCTIONS:", None),
                             (None, "junk\nINGREDIENTS: 'x'\nmore, stuff\nINSTRUCTIONS: Go.", None)])
    got = [r.text for r in gen.structure_recipes(df, templates(spark)).orderBy("generation_id").collect()]
    assert got == ["TITLE: A\nINGREDIENTS: salt, oil\nINSTRUCTIONS: Boil. Stir.",
                   "TITLE: Unknown\nINGREDIENTS: None\nINSTRUCTIONS: None",
                   "TITLE: Pulled Pork\nINGREDIENTS: a, b\nINSTRUCTIONS: ",
                   "TITLE: Unknown\nINGREDIENTS: x, more, stuff\nINSTRUCTIONS: Go."]


@pytest.mark.parametrize("path, text, expected", [
    # Made-up outputs, with the result that the rules give by hand.
    ("/p/Stew.jpg", "TITLE:  Stew \nINGREDIENTS: salt", "TITLE: Stew\nINGREDIENTS: salt\nINSTRUCTIONS: None"),
    ("/p/Pork.jpg", "TITLE: Mine\nINSTRUCTIONS: Fry.", "TITLE: Pulled Pork\nINGREDIENTS: None\nINSTRUCTIONS: Fry."),
    ("/pork/soup.jpg", "TITLE: Soup", "TITLE: Soup\nINGREDIENTS: None\nINSTRUCTIONS: None"),
    ("turkey-pork.jpg", "", "TITLE: Roast Turkey\nINGREDIENTS: None\nINSTRUCTIONS: None"),
    ("x", "title: low\nlost line\nINGREDIENTS:\n'a b', 'c'\nsalt\n'c'", "TITLE: Unknown\nINGREDIENTS: a b, c, salt\nINSTRUCTIONS: None"),
    ("x", "INSTRUCTIONS: Cut.\n  Boil. \nTITLE: Late\nServe.", "TITLE: Late\nINGREDIENTS: None\nINSTRUCTIONS: Cut. Boil. Serve."),
    ("x", "INGREDIENTS: '', 'oil'\nINSTRUCTIONS:\nINGREDIENTS: egg", "TITLE: Unknown\nINGREDIENTS: oil, egg\nINSTRUCTIONS: "),
])
def test_structure_by_hand(spark, path, text, expected):
    found = gen.structure_recipes(generations(spark, [(path, text, None)]), templates(spark)).first().text
    assert found == expected


@pytest.mark.parametrize("path, text, expected", [
    # Made-up outputs: null text, white space alone, near repeats, filler in another case and beside a kept name.
    (None, None, []), ("x", " \t\n\n", []), ("x", "b\na\nb\na \nA", ["b", "a", "a ", "A"]),
    ("x", "Use BAKING SHEET\nok", ["ok"]), ("/p/SHRIMP 1.png", "baking sheet\nok", ["baking sheet", "ok"]),
    ("/shrimp/x.png", "baking sheet", []), ("x", "baking  sheet", ["baking  sheet"]),
])
def test_dedupe_lines_by_hand(spark, path, text, expected):
    assert gen.dedupe_generation_lines(generations(spark, [(path, text, None)])).first().lines == expected


def test_dedupe_lines(spark):
    df = generations(spark, [("/x/turkey.jpg", "a\n\n a\na\nOn a Baking Sheet\n  \n", None),
                             ("/x/beef.jpg", "a\nOn a Baking Sheet", None)])
    got = [r.lines for r in gen.dedupe_generation_lines(df).orderBy("generation_id").collect()]
    assert got == [["a", " a", "On a Baking Sheet"], ["a"]]


def test_fallbacks_golden(spark):
    df = generations(spark, [("/x/pasta.jpg", "INSTRUCTIONS: Preheat oven.", None),
                             ("/x/pork.jpg", "INSTRUCTIONS: Preheat oven.", None),
                             ("/x/shrimp.jpg", None, "out of memory"),
                             ("/x/soup.jpg", "TITLE: Soup\nINGREDIENTS: water\nINSTRUCTIONS: Heat.", None)])
    got = gen.apply_fallbacks(df, templates(spark)).orderBy("generation_id").collect()
    assert [r.is_fallback for r in got] == [True, False, True, False]
    assert got[0].output == "[SIMULATED]\nTITLE: Grilled Chicken\nINGREDIENTS: chicken\nINSTRUCTIONS: Grill."
    assert got[1].output == "TITLE: Pulled Pork\nINGREDIENTS: None\nINSTRUCTIONS: Preheat oven."
    assert got[2].output.startswith("[SIMULATED]\nTITLE: Shrimp Curry")
    assert got[3].output == "TITLE: Soup\nINGREDIENTS: water\nINSTRUCTIONS: Heat."
