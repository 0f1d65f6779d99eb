import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tokenizers import Tokenizer
from tokenizers.models import WordLevel
from tokenizers.pre_tokenizers import WhitespaceSplit

from larder.operators import models
from larder.plans import catalog as pc
from larder.sources.tables import load


def test_encode_labels_golden(spark):
    df = spark.createDataFrame([(1, "b"), (2, "a"), (3, "B"), (4, "b"), (5, None)], "recipe_id long, Title string")
    got = {r.Title: r.label for r in models.encode_labels(df).collect()}
    assert got == {"B": 0, "a": 1, "b": 2}


def test_token_encoding(spark):
    vocab = spark.createDataFrame([(0, "<pad>"), (1, "<eos>"), (2, "<unk>"), (3, "salt"), (4, "Boil")],
                                  "token_id int, token string")
    docs = spark.createDataFrame([(1, "salt  Boil\tboil"), (2, ""), (3, "salt " * 10)], "k long, t string")
    got = {r.k: r for r in models.encode_words(docs, "k", F.col("t"), vocab, max_len=4).collect()}
    assert got[1].input_ids == [3, 4, 2, 0] and got[1].attention_mask == [1, 1, 1, 0]
    assert got[1].labels == [3, 4, 2, -100]
    assert got[2].input_ids == [0, 0, 0, 0] and got[2].labels == [-100] * 4
    assert got[3].input_ids == [3, 3, 3, 3] and got[3].attention_mask == [1, 1, 1, 1]


def test_top_k(spark):
    df = spark.createDataFrame([(1, [0.1, 0.5, 0.5, 0.2]), (2, [1.0, 0.0, 0.0, 0.0])],
                               "image_id long, probabilities array<double>")
    got = [(r.image_id, r.rank, r["class"]) for r in models.top_k_predictions(df).orderBy("image_id", "rank").collect()]
    assert got == [(1, 1, 1), (1, 2, 2), (1, 3, 3), (2, 1, 0), (2, 2, 1), (2, 3, 2)]


def test_classifier_beats_nearest_mean(spark, sf001):
    features = load(spark, sf001, "features")
    model, rows = models.fit_classifier(features)
    rows = rows.collect()
    kept = {r.image_id: r for r in models.valid_embeddings(features, True).collect()}
    train = [r for r in rows if r.split == "train"]
    val = [r for r in rows if r.split == "val"]
    means = {}
    for r in train:
        means.setdefault(r.label, []).append(np.array(kept[r.image_id].embedding, dtype=float))
    centroids = {k: np.mean(v, axis=0) for k, v in means.items()}
    labels = sorted(centroids)

    def nearest(e):
        d = [np.linalg.norm(np.array(e, dtype=float) - centroids[k]) for k in labels]
        return labels[int(np.argmin(d))]

    ncm = np.mean([nearest(kept[r.image_id].embedding) == r.label for r in val])
    acc = np.mean([r.predicted == r.label for r in val])
    assert acc >= ncm - 0.02
    counts = {}
    for r in rows:
        c = counts.setdefault(r.label, [0, 0])
        c[0] += 1
        c[1] += r.split == "val"
    assert all(v == math.floor(0.2 * c + 0.5) for c, v in counts.values())
    probs = models.classify_images(features, model).collect()
    for p in probs:
        assert abs(sum(p.probabilities) - 1) < 1e-6
    metrics = {r.split: r for r in models.classifier_metrics(
        spark.createDataFrame(rows), spark.createDataFrame(probs)).collect()}
    assert abs(metrics["val"].accuracy - acc) < 1e-12


def test_lookup_not_found(spark):
    # Made-up catalog, labels and predictions.
    catalog = spark.createDataFrame([(5, "A", "i", "s"), (3, "A", "j", "t"), (4, "B", "k", "u")],
                                    "recipe_id long, Title string, Ingredients string, Instructions string")
    labels = spark.createDataFrame([(0, "A"), (1, "B"), (2, "C")], "label int, Title string")
    preds = spark.createDataFrame([(10, 0), (11, 2), (12, None), (13, 9)], "image_id long, label int")
    got = {r.image_id: r for r in models.lookup_recipes(preds, labels, catalog).collect()}
    assert got[10].recipe_id == 3 and got[10].Ingredients == "j"
    assert got[11].recipe_id is None and got[11].Instructions == models.NOT_FOUND
    assert got[12].Title is None and got[13].Title is None


def test_tokenizer_file_matches_word_encoding(spark, sf001, tmp_path):
    catalog = pc.read_catalog(spark, sf001, ["Title", "Ingredients", "Instructions"])
    vocab = load(spark, sf001, "vocabulary")
    tokenizer = Tokenizer(WordLevel({r.token: r.token_id for r in vocab.collect()}, unk_token="<unk>"))
    tokenizer.pre_tokenizer = WhitespaceSplit()
    path = str(tmp_path / "words.json")
    tokenizer.save(path)
    text = pc.tx.compose_text("Title", "Ingredients", "Instructions", "\n")
    by_file = {r.recipe_id: r for r in models.tokenize_with_file(catalog, "recipe_id", text, path).collect()}
    by_join = {r.recipe_id: r for r in models.tokenize_texts(catalog, vocab).collect()}
    assert by_file.keys() == by_join.keys()
    same = sum(by_file[k].input_ids == by_join[k].input_ids and by_file[k].labels == by_join[k].labels
               for k in by_join)
    assert same == len(by_join)


def test_lm_labels_and_one_hot(spark):
    df = spark.createDataFrame([([5, 7, 0, 0], [1, 1, 0, 0], 2)], "ids array<int>, mask array<int>, label int")
    row = df.select(models.lm_labels("ids", "mask").alias("a"),
                    models.lm_labels("ids", "mask", mask_padding=False).alias("b"),
                    models.lm_labels("ids", "mask", image_slot=True).alias("c")).first()
    assert row.a == [5, 7, -100, -100] and row.b == [5, 7, 0, 0] and row.c == [-100, 5, 7, -100, -100]
    hot = models.one_hot_labels(spark.createDataFrame([(0,), (2,)], "label int")).orderBy("label").collect()
    assert [list(r.target) for r in hot] == [[1.0, 0.0, 0.0], [0.0, 0.0, 1.0]]


@pytest.mark.parametrize("together, broadcast", [(2048, 200), (3, 200), (3, 0)])
def test_probabilities_by_blocks_of_classes(spark, monkeypatch, together, broadcast):
    monkeypatch.setattr(models, "CLASSES_TOGETHER", together)
    monkeypatch.setattr(models, "MAX_BROADCAST_BLOCKS", broadcast)
    means = {0: [1.0, 0.0], 2: [0.0, 1.0], 3: [1.0, 1.0], 7: [-1.0, 0.5]}  # no class 1, 4, 5 or 6
    model = spark.createDataFrame([(k, m, -sum(x * x for x in m) / 2, 0.5) for k, m in means.items()],
                                  "label int, mean array<double>, bias double, scale double")
    images = {1: [0.5, 0.25], 2: [-3.0, 2.0], 3: [0.0, 0.0]}
    rows = models.centroid_probabilities(spark.createDataFrame(list(images.items()), "image_id long, embedding array<float>"), model).collect()
    assert len(rows) == 3
    for number, found in rows:
        weights = {k: math.exp(-sum((a - b) ** 2 for a, b in zip(m, images[number]))) for k, m in means.items()}
        expected = [weights.get(k, 0) / sum(weights.values()) for k in range(8)]
        assert all(abs(a - b) < 1e-9 for a, b in zip(found, expected, strict=True))


def test_very_many_classes(spark):
    model = spark.range(100_000).select(F.col("id").cast("int").alias("label"), F.array(F.col("id").cast("double")).alias("mean"),
                                        (-F.col("id") * F.col("id") / 2).alias("bias"), F.lit(0.01).alias("scale"))
    images = spark.createDataFrame([(1, [70_000.0]), (2, [3.0])], "image_id long, embedding array<double>")
    scored = models.centroid_probabilities(images, model)
    best = scored.select("image_id", F.size("probabilities"), (F.array_position("probabilities", F.array_max("probabilities")) - 1))
    assert sorted(tuple(r) for r in best.collect()) == [(1, 100_000, 70_000), (2, 100_000, 3)]
