import random

from larder.functions import porter
from larder.operators import metrics


def test_example_scores():
    assert round(metrics.bleu4_score("a b c d", "a b c e"), 6) == 0.397635
    assert round(metrics.rouge_l_score("a b c d", "a b c e"), 6) == 0.75
    assert round(metrics.meteor_score("a b c d", "a b c e"), 6) == 0.736111
    assert metrics.bleu4_score("", "a b") == 0.0 and metrics.bleu4_score("x y", "a b") == 0.0
    assert metrics.rouge_l_score("", "a") == 0.0 and metrics.meteor_score("q", "a") == 0.0


def _lcs_dp(a, b):
    prev = [0] * (len(b) + 1)
    for x in a:
        cur = [0]
        for j, y in enumerate(b):
            cur.append(prev[j] + 1 if x == y else max(prev[j + 1], cur[j]))
        prev = cur
    return prev[-1]


def test_lcs_matches_dynamic_program():
    rng = random.Random(3)
    for _ in range(300):
        a = [rng.choice("abcd") for _ in range(rng.randint(0, 30))]
        b = [rng.choice("abcde") for _ in range(rng.randint(0, 30))]
        assert metrics.lcs_length(a, b) == _lcs_dp(a, b)
        assert metrics.lcs_length(a, b) == metrics.lcs_length(b, a)


def test_porter_stems():
    cases = {"caresses": "caress", "ponies": "poni", "cats": "cat", "feed": "feed", "agreed": "agre",
             "plastered": "plaster", "motoring": "motor", "sing": "sing", "conflated": "conflat",
             "hopping": "hop", "filing": "file", "happy": "happi", "relational": "relat",
             "conditional": "condit", "generalization": "gener", "hopeful": "hope", "goodness": "good",
             "revival": "reviv", "adjustment": "adjust", "adoption": "adopt", "probate": "probat",
             "controll": "control", "roll": "roll", "tomatoes": "tomato", "sliced": "slice"}
    for word, stem in cases.items():
        assert porter.stem(word) == stem, word


def test_meteor_stem_stage():
    assert metrics.meteor_score("boiled eggs", "boil egg") > 0.0
    assert metrics.meteor_score("boiled eggs", "boiled eggs") > metrics.meteor_score("boiled eggs", "boil egg") * 0.99


def test_meteor_matches_synonyms(spark):
    senses = {"fry": ["cook in fat", "young fish"], "saute": ["cook in fat"], "minnow": ["young fish"], "dish": ["plate"]}
    # 1 of 2 words match: F = 0.5, one chunk of one match halves it
    assert metrics.meteor_score("fry rice", "saute rice") == 0.25
    # both match, in one chunk: F = 1, penalty 0.5 / 8
    assert metrics.meteor_score("fry rice", "saute rice", senses=senses) == 0.9375
    # "saute" and "minnow" mean different things; equal words still match first
    assert metrics.meteor_score("saute", "minnow", senses=senses) == 0
    assert metrics.meteor_score("saute fry", "fry saute", senses=senses) == metrics.meteor_score("saute fry", "fry saute") == 0.5
    # "saute" matches itself, "fry" its other meaning
    assert metrics.meteor_score("saute fry", "saute minnow", senses=senses) == 0.9375
    table = spark.createDataFrame([(w, s) for w in senses for s in senses[w]] + [("Fry", "young fish"), (None, "plate")], "word string, sense string")
    pairs = spark.createDataFrame([(1, "a", 1, "Fry rice", "saute rice", ""), (2, "a", 1, "", "x", "")],
                                  "generation_id long, run_id string, recipe_id long, graded string, truth string, raw string")
    assert [r.meteor for r in metrics.pair_scores(pairs, table).orderBy("generation_id").collect()] == [0.9375, 0.0]
    assert [r.meteor for r in metrics.pair_scores(pairs).orderBy("generation_id").collect()] == [0.25, 0.0]


def test_summary_on_tables(spark, sf001):
    from larder.plans import evaluation as ev
    rows = ev.score_generation_run_query(spark, sf001).collect()
    f1 = {r.run_id: r for r in ev.title_presence_f1_query(spark, sf001).collect()}
    for r in rows:
        assert 0.0 <= r.bleu4 <= 1.0 and 0.0 <= r.rouge_l <= 1.0 and 0.0 <= r.meteor <= 1.0
        assert abs(r.title_f1 - f1[r.run_id].title_f1) < 1e-12 and r.n == f1[r.run_id].n
