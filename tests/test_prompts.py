import pytest
from conftest import recipes_frame

from larder.operators import inference
from larder.plans import evaluation

PIXELS = "image_id long, path string, height int, width int, channels int, data binary"


@pytest.fixture
def echo():
    """A made-up generator that answers with its prompt and fails on one photo."""
    def make():
        def generate(row, settings):
            if row.image_id == 2:
                raise ValueError("no dish in sight")
            return settings["prompt"]
        return generate
    return make


def photos(spark):
    return spark.createDataFrame([(i, f"d/p{i}.jpg", 1, 1, 3, b"abc") for i in (1, 2, 3)], PIXELS)


def test_the_callers_prompt_reaches_the_generator(spark, echo):
    found = {r.image_id: r for r in inference.generate_texts(photos(spark), echo, prompt="What is this?").collect()}
    assert found[1].text == found[3].text == "What is this?" and found[2].text is None
    assert found[2].error == "ValueError: no dish in sight" and found[1].error is None
    found = inference.generate_texts(photos(spark), echo, "title-sampling").collect()
    assert {r.text for r in found} == {"TITLE:", None} and {r.preset for r in found} == {"title-sampling"}


def test_prompts_are_compared_by_their_scores(spark, echo):
    catalog = recipes_frame(spark, [(1, "Soup", "leek", "boil it well", "p1"), (2, "Pie", "flour", "bake it", "p2"), (3, "Tea", "tea", "brew", "none")])
    files = spark.createDataFrame([(f"d/p{i}.jpg", f"p{i}.jpg") for i in (1, 2, 3)], "path string, file_name string")
    prompts = {"right": "TITLE: Soup\nINGREDIENTS: leek\nINSTRUCTIONS: boil it well", "wrong": "no idea"}
    found = {r.run_id: r for r in evaluation.compare_prompts(photos(spark), files, catalog, prompts, echo).collect()}
    assert {(r.prompt, r.n_photos, r.n_failed, r.n) for r in found.values()} == {(p, 3, 1, 2) for p in prompts.values()}
    assert found["right"].rouge_l == 0.5 and found["wrong"].rouge_l < 0.5
    assert (found["right"].error_rate, found["wrong"].error_rate) == (50.0, 100.0)
