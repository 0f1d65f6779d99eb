"""Labels, token encodings, the title classifier and its predictions.

The title classifier is a linear softmax over image embeddings, fitted with
distributed aggregates (class means and a pooled variance); MLlib's
multinomial logistic regression is the alternative. Everything around it
(label dictionary, stratified split, top-k, lookups, metrics) is built-in
column work; images meet the model's classes in blocks.
"""

from __future__ import annotations

from typing import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions import text as tx
from larder.session import save_once
from larder.operators.ranking import with_order_position
from larder.operators.sampling import split_stratified

EMBEDDING_SIZE = 32
NOT_FOUND = "Recipe details not found"
UNKNOWN_TOKEN_ID = 2
PAD_TOKEN_ID = 0
IGNORED_LABEL = -100
# Largest vocabulary broadcast to every task (larger ones are shuffle-joined).
MAX_BROADCAST_VOCABULARY = 500_000
# Classes that an image is compared with at once.
CLASSES_TOGETHER = 2048
# Most blocks of classes broadcast to every task: about 130 MB; more are shuffle-joined.
MAX_BROADCAST_BLOCKS = 200


def encode_labels(catalog: DataFrame) -> DataFrame:
    """Distinct non-null titles numbered from 0 in code-point order."""
    titles = catalog.where(F.col("Title").isNotNull()).select("Title").distinct()
    return with_order_position(titles, "Title", "label").select(F.col("label").cast("int"), "Title")


def encode_words(docs: DataFrame, key: str, text, vocabulary: DataFrame, max_len: int = 512,
                 mask_padding: bool = True) -> DataFrame:
    """Fixed-length word encodings ``(key, input_ids, attention_mask, labels)``.

    Words are the white-space separated pieces of ``text``; the first
    ``max_len`` are looked up in the vocabulary with an equi-join (broadcast
    when the vocabulary is small) and reassembled in order. Unknown words get
    id 2; padding is id 0, mask 0 and label -100.
    """
    from larder.operators.ingredients import broadcast_if_small
    words = F.filter(F.split(tx.col_of(text), tx.WS + "+", -1), lambda w: w != F.lit(""))
    exploded = docs.select(key, F.posexplode_outer(F.slice(words, 1, max_len)).alias("pos", "token"))
    vocab = broadcast_if_small(vocabulary.select("token", "token_id"), MAX_BROADCAST_VOCABULARY)
    looked_up = exploded.join(vocab, "token", "left").select(
        key, "pos", F.when(F.col("pos").isNotNull(),
                           F.coalesce("token_id", F.lit(UNKNOWN_TOKEN_ID))).alias("token_id"))
    grouped = looked_up.groupBy(key).agg(F.array_sort(F.collect_list(
        F.when(F.col("pos").isNotNull(), F.struct("pos", "token_id")))).alias("_t"))
    ids = F.transform("_t", lambda e: e["token_id"])
    pad = F.lit(max_len) - F.size("_t")
    input_ids = F.concat(ids, F.array_repeat(F.lit(PAD_TOKEN_ID), pad))
    mask = F.concat(F.array_repeat(F.lit(1), F.size("_t")), F.array_repeat(F.lit(0), pad))
    labels = F.concat(ids, F.array_repeat(F.lit(IGNORED_LABEL), pad)) if mask_padding else input_ids
    return grouped.select(key, input_ids.cast("array<int>").alias("input_ids"),
                          mask.cast("array<int>").alias("attention_mask"),
                          labels.cast("array<int>").alias("labels"))


def tokenize_texts(catalog: DataFrame, vocabulary: DataFrame, max_len: int = 512) -> DataFrame:
    """Word-level encodings of every recipe's newline marked text."""
    text = tx.compose_text("Title", "Ingredients", "Instructions", "\n")
    return encode_words(catalog, "recipe_id", text, vocabulary, max_len)


def valid_embeddings(features: DataFrame, require_label: bool) -> DataFrame:
    """Rows with exactly 32 non-NaN values (and a label, when required), de-duplicated."""
    ok = (F.size("embedding") == EMBEDDING_SIZE) & ~F.exists("embedding", lambda x: F.isnan(x))
    if require_label:
        ok = ok & F.col("label").isNotNull()
    return features.where(F.col("embedding").isNotNull() & ok).dropDuplicates()


def _vectors(df: DataFrame) -> DataFrame:
    from pyspark.ml.functions import array_to_vector
    return df.withColumn("features", array_to_vector(F.col("embedding").cast("array<double>")))


def _centroid_model(train: DataFrame, dim: int = EMBEDDING_SIZE) -> DataFrame:
    """Class means and pooled variance of the training embeddings.

    The model is one row per class: ``(label, mean, bias, scale)``. Its
    logits ``(mean . x - |mean|^2 / 2) / variance`` are the posterior of
    Gaussian classes with a shared isotropic variance and equal priors, so
    the softmax is a linear classifier whose most probable class is the
    nearest class mean. Everything is a distributed aggregate.
    """
    x = F.col("embedding")
    means = train.groupBy("label").agg(
        F.array(*[F.avg(x[i].cast("double")) for i in range(dim)]).alias("mean"))
    with_mean = train.join(F.broadcast(means), "label")
    sq = F.aggregate(F.zip_with(x, F.col("mean"), lambda a, b: (a.cast("double") - b) * (a.cast("double") - b)),
                     F.lit(0.0), lambda acc, v: acc + v)
    variance = with_mean.agg((F.avg(sq) / dim).alias("v")).scalar()
    norm2 = F.aggregate(F.transform("mean", lambda m: m * m), F.lit(0.0), lambda a, v: a + v)
    return means.select("label", "mean", (-norm2 / 2).alias("bias"),
                        F.greatest(variance, F.lit(1e-12)).alias("scale"))


def fit_classifier(features: DataFrame, model_path: str | None = None, seed: str = "classifier-split",
                   method: str = "centroid", max_iter: int = 200, reg_param: float = 1e-3):
    """Stratified 80/20 split by label, then a softmax classifier fitted on 'train'.

    ``method='centroid'`` (default) fits the shared-variance Gaussian softmax
    of :func:`_centroid_model`; ``method='logistic'`` fits MLlib's
    multinomial logistic regression. Returns ``(model, rows)`` where rows are
    ``(image_id, split, label, predicted)`` for every kept image; saves the
    model when ``model_path`` is given (a centroid model that is there already stays). Fails when fewer than two labels occur.
    """
    kept = valid_embeddings(features, require_label=True)
    n_labels = kept.select("label").distinct().limit(2).count()
    if n_labels < 2:
        raise ValueError("the classifier needs at least two labels")
    split = split_stratified(kept, "label", seed=seed, key="image_id").checkpoint(eager=True)
    train = split.where(F.col("split") == "train")
    if method == "logistic":
        from pyspark.ml.classification import LogisticRegression
        lr = LogisticRegression(family="multinomial", featuresCol="features", labelCol="label_d",
                                maxIter=max_iter, regParam=reg_param)
        model = lr.fit(_vectors(train).withColumn("label_d", F.col("label").cast("double")))
        if model_path:
            model.save(model_path)
    else:
        model = _centroid_model(train).checkpoint(eager=True)
        if model_path:
            save_once(model, model_path)
    scored = classify_images(split, model, deduplicate=False)
    top1 = F.array_position("probabilities", F.array_max("probabilities")) - 1
    rows = split.join(scored, "image_id").select(
        "image_id", "split", F.col("label").cast("int"), top1.cast("int").alias("predicted"))
    return model, rows


def load_classifier(spark, model_path: str):
    """A saved classifier: the centroid model table, or an MLlib model folder."""
    from larder.session import path_exists
    if path_exists(spark, f"{model_path}/metadata"):
        from pyspark.ml.classification import LogisticRegressionModel
        return LogisticRegressionModel.load(model_path)
    return spark.read.parquet(model_path)


def class_blocks(model: DataFrame, n_classes: int) -> DataFrame:
    """The classes ``0 .. n_classes - 1`` in rows ``_block, _m`` of ``CLASSES_TOGETHER``; null where the model has no such class."""
    numbers = model.sparkSession.range(n_classes).select(F.col("id").alias("_class"))
    known = model.select(F.col("label").cast("long").alias("_class"), F.struct("mean", "bias", "scale").alias("_c"))
    return numbers.join(known, "_class", "left").groupBy(F.floor(F.col("_class") / CLASSES_TOGETHER).alias("_block")).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_class", "_c"))), lambda e: e["_c"]).alias("_m"))


def centroid_probabilities(df: DataFrame, model: DataFrame) -> DataFrame:
    """``image_id, probabilities``: the softmax over classes ``0 .. max label`` for each ``image_id, embedding``.

    Each image meets one block of classes at a time, so no value holds the whole model.
    """
    n_classes = model.agg(F.max("label")).first()[0] + 1
    n_blocks = -(-n_classes // CLASSES_TOGETHER)
    blocks = class_blocks(model, n_classes)
    if n_blocks <= MAX_BROADCAST_BLOCKS:
        blocks = F.broadcast(blocks)
    logits = F.transform("_m", lambda c: (F.aggregate(F.zip_with(
        c["mean"], "embedding", lambda a, b: a * b.cast("double")), F.lit(0.0), lambda acc, v: acc + v) + c["bias"]) / c["scale"])
    scored = df.withColumn("_block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_blocks - 1).cast("long")))).join(
        blocks, "_block").select("image_id", "_block", logits.alias("_z"))
    if n_blocks > 1:
        scored = scored.groupBy("image_id").agg(F.flatten(F.transform(
            F.array_sort(F.collect_list(F.struct("_block", "_z"))), lambda e: e["_z"])).alias("_z"))
    # the one-element arrays bind the maximum and the sum, which would otherwise be computed again for every class
    weights = F.transform(F.array(F.struct("_z", F.array_max("_z").alias("top"))), lambda s: F.transform(
        s["_z"], lambda z: F.coalesce(F.exp(z - s["top"]), F.lit(0.0))))
    summed = F.transform(weights, lambda w: F.struct(w.alias("w"), F.aggregate(w, F.lit(0.0), lambda acc, e: acc + e).alias("sum")))
    shares = F.transform(summed, lambda s: F.transform(s["w"], lambda e: e / s["sum"]))
    return scored.select("image_id", shares[0].alias("probabilities"))


def classify_images(features: DataFrame, model, deduplicate: bool = True) -> DataFrame:
    """Class probabilities for every valid embedding, labelled or not."""
    kept = features
    if deduplicate:
        kept = valid_embeddings(features, require_label=False).select("image_id", "embedding").dropDuplicates(
            ["image_id"])
    if isinstance(model, DataFrame):
        return centroid_probabilities(kept.select("image_id", "embedding"), model)
    from pyspark.ml.functions import vector_to_array
    scored = model.transform(_vectors(kept.select("image_id", "embedding")))
    return scored.select("image_id", vector_to_array("probability").alias("probabilities"))


def classifier_metrics(rows: DataFrame, probabilities: DataFrame, eps: float = 1e-7) -> DataFrame:
    """Accuracy and clipped categorical cross-entropy per split."""
    joined = rows.join(probabilities, "image_id")
    top1 = F.array_position("probabilities", F.array_max("probabilities")) - 1
    p = F.try_element_at("probabilities", F.col("label").cast("int") + 1)
    clipped = F.least(F.greatest(F.coalesce(p, F.lit(0.0)), F.lit(eps)), F.lit(1 - eps))
    return joined.groupBy("split").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((top1 == F.col("label")).cast("double")).alias("accuracy"),
        F.avg(-F.log(clipped)).alias("cross_entropy"))


def softmax(values) -> Column:
    v = F.transform(tx.col_of(values), lambda x: x.cast("double"))
    top = F.array_max(v)
    ex = F.transform(v, lambda x: F.exp(x - top))
    total = F.aggregate(ex, F.lit(0.0), lambda a, x: a + x)
    return F.transform(ex, lambda x: x / total)


def top_k_classes(probabilities, k: int = 3) -> Column:
    """The ``k`` most probable classes as ``array<struct<class, confidence>>``, ties to the lower index."""
    ranked = F.array_sort(F.transform(tx.col_of(probabilities), lambda p, i: F.struct(
        (-p).alias("neg"), i.alias("class"))))
    return F.transform(F.slice(ranked, 1, k), lambda e: F.struct(
        e["class"].cast("int").alias("class"), (-e["neg"]).alias("confidence")))


def top_k_predictions(scored: DataFrame, prob_col: str = "probabilities", k: int = 3) -> DataFrame:
    """``(image_id, rank, class, confidence)`` rows, rank 1 to ``k``."""
    return scored.select("image_id", F.posexplode(top_k_classes(prob_col, k)).alias("pos", "c")).select(
        "image_id", (F.col("pos") + 1).cast("int").alias("rank"), F.col("c.class").alias("class"),
        F.col("c.confidence").alias("confidence"))


def first_recipe_per_title(catalog: DataFrame) -> DataFrame:
    """The lowest-id recipe of every title (partial aggregation handles hot titles)."""
    first = catalog.where(F.col("Title").isNotNull()).groupBy("Title").agg(
        F.min(F.struct("recipe_id", "Ingredients", "Instructions")).alias("_r"))
    return first.select("Title", F.col("_r.recipe_id").alias("recipe_id"),
                        F.col("_r.Ingredients").alias("Ingredients"),
                        F.col("_r.Instructions").alias("Instructions"))


def lookup_recipes(predictions: DataFrame, labels: DataFrame, catalog: DataFrame,
                   label_col: str = "label") -> DataFrame:
    """Decode predicted labels to titles and attach each title's first recipe."""
    decoded = predictions.join(labels.withColumnRenamed("label", label_col), label_col, "left")
    found = decoded.join(first_recipe_per_title(catalog), "Title", "left")
    return found.select(
        "*",
    ).withColumn("Ingredients", F.when(F.col("recipe_id").isNull(), F.lit(NOT_FOUND)).otherwise(
        F.col("Ingredients"))).withColumn(
        "Instructions", F.when(F.col("recipe_id").isNull(), F.lit(NOT_FOUND)).otherwise(F.col("Instructions")))


def tokenize_with_file(df: DataFrame, key: str, text, tokenizer_file: str, max_len: int = 512,
                       pad_id: int = PAD_TOKEN_ID, mask_padding: bool = True) -> DataFrame:
    """Fixed-length encodings from a supplied ``tokenizers`` JSON file.

    The file is shipped to every executor with ``addFile`` and loaded once per
    Python worker inside an iterator pandas UDF; texts are encoded in Arrow
    batches with truncation and padding to ``max_len``.
    """
    import os

    from pyspark import SparkFiles
    from larder.session import ship_package

    spark = df.sparkSession
    ship_package(spark)
    spark.sparkContext.addFile(tokenizer_file)
    name = os.path.basename(tokenizer_file)
    schema = "input_ids array<int>, attention_mask array<int>, labels array<int>"

    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        from tokenizers import Tokenizer
        tok = Tokenizer.from_file(SparkFiles.get(name))
        tok.enable_truncation(max_len)
        tok.enable_padding(length=max_len, pad_id=pad_id)
        for texts in batches:
            encs = tok.encode_batch(texts.fillna("").tolist())
            ids = [e.ids for e in encs]
            masks = [e.attention_mask for e in encs]
            if mask_padding:
                labels = [[i if m else IGNORED_LABEL for i, m in zip(e.ids, e.attention_mask)] for e in encs]
            else:
                labels = ids
            yield pd.DataFrame({"input_ids": ids, "attention_mask": masks, "labels": labels})

    udf = F.pandas_udf(encode, schema)
    return df.select(key, udf(tx.col_of(text)).alias("e")).select(key, "e.*")


def lm_labels(input_ids, attention_mask, mask_padding: bool = True, image_slot: bool = False) -> Column:
    """Language-model labels: the ids, padding set to -100 when masking.

    With ``image_slot`` a leading -100 stands for the image embedding that the
    caption model puts before the text tokens.
    """
    ids, mask = tx.col_of(input_ids), tx.col_of(attention_mask)
    labels = F.zip_with(ids, mask, lambda i, m: F.when(m == 1, i).otherwise(F.lit(IGNORED_LABEL))) \
        if mask_padding else ids
    if image_slot:
        labels = F.concat(F.array(F.lit(IGNORED_LABEL)), labels)
    return labels.cast("array<int>")


def one_hot_labels(df: DataFrame, label_col: str = "label", out_col: str = "target"):
    """Dense one-hot targets for every class up to the highest label (MLlib encoder)."""
    from pyspark.ml.feature import OneHotEncoder
    from pyspark.ml.functions import vector_to_array
    encoder = OneHotEncoder(inputCols=[label_col], outputCols=["_onehot"], dropLast=False)
    model = encoder.fit(df)
    return model.transform(df).withColumn(out_col, vector_to_array("_onehot")).drop("_onehot")
