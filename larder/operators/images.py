"""Photo-store operators: listing, resolving recipes to photos, tensors, crops.

Resolution joins are equi-joins on file names. The photo bytes are never part
of a join: only ``path`` and ``file_name`` are selected from the store, so the
Parquet scan prunes ``content`` away.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.functions import text as tx
from larder.functions.hashing import seeded_uniform
from larder.session import ship_package, spread_for_python

# Extensions tried, in priority order, when resolving a recipe's photo.
TRAINING_EXTENSIONS = [".jpg", ".jpeg", ".png"]
# The classifier also accepts the bare name first.
CLASSIFIER_EXTENSIONS = ["", ".jpg", ".jpeg", ".png"]

IMAGE_NAME_PATTERN = r"(?i)\.(jpg|jpeg|png)$"

TENSOR_SIDE = 224
TENSOR_VALUES = TENSOR_SIDE * TENSOR_SIDE * 3

# byte / 127.5 - 1 for every byte value, rounded once to float32.
_SCALED_BYTES = (np.arange(256, dtype=np.float64) / 127.5 - 1.0).astype(np.float32)


def scan_images(files: DataFrame) -> DataFrame:
    """Image files by extension (any case), with stem and lower-case extension."""
    ext = F.regexp_extract("file_name", r"(?i)\.(jpg|jpeg|png)$", 1)
    return files.where(F.col("file_name").rlike(IMAGE_NAME_PATTERN)).select(
        "path", "file_name", tx.drop_image_extension("file_name").alias("stem"),
        F.lower(ext).alias("ext"), "length")


def _candidates(catalog: DataFrame, extensions: list[str]) -> DataFrame:
    exts = F.array(*[F.struct(F.lit(i).alias("prio"), F.lit(e).alias("ext"))
                     for i, e in enumerate(extensions)])
    return catalog.where(F.col("Image_Name").isNotNull()).select(
        "recipe_id", "Image_Name", F.explode(exts).alias("c")).select(
        "recipe_id", F.col("c.prio").alias("prio"),
        F.concat(F.col("Image_Name"), F.col("c.ext")).alias("file_name"))


def resolve_images(catalog: DataFrame, files: DataFrame,
                   extensions: list[str] = TRAINING_EXTENSIONS) -> DataFrame:
    """``(recipe_id, image_path)`` for recipes with a photo.

    The first extension with any file wins; among files of that name in
    several folders, the lowest path.
    """
    names = files.select("file_name", "path")
    matched = _candidates(catalog, extensions).join(names, "file_name")
    best = matched.groupBy("recipe_id").agg(F.min(F.struct("prio", "path")).alias("_best"))
    return best.select("recipe_id", F.col("_best.path").alias("image_path"))


def attach_images(catalog: DataFrame, files: DataFrame,
                  extensions: list[str] = TRAINING_EXTENSIONS) -> DataFrame:
    """Every catalog recipe with its resolved photo path (null when none)."""
    resolved = resolve_images(catalog, files, extensions)
    return catalog.select("recipe_id", "Image_Name").join(resolved, "recipe_id", "left")


def with_images(catalog: DataFrame, files: DataFrame,
                extensions: list[str] = TRAINING_EXTENSIONS) -> DataFrame:
    """Catalog rows that resolve to a photo, with ``image_path`` added."""
    return catalog.join(resolve_images(catalog, files, extensions), "recipe_id")


def image_coverage(catalog: DataFrame, files: DataFrame,
                   extensions: list[str] = CLASSIFIER_EXTENSIONS) -> DataFrame:
    """``has_image`` per recipe, by exact name plus extension in any folder."""
    present = (_candidates(catalog, extensions)
               .join(files.select("file_name"), "file_name", "left_semi")
               .select("recipe_id").distinct().withColumn("_hit", F.lit(True)))
    return catalog.select("recipe_id").join(present, "recipe_id", "left").select(
        "recipe_id", F.coalesce("_hit", F.lit(False)).alias("has_image"))


def image_keys(catalog: DataFrame, files: DataFrame) -> DataFrame:
    """Normalised join keys of recipe image names and of image file names."""
    recipes = catalog.where(F.col("Image_Name").isNotNull()).select(
        F.lit("recipe").alias("kind"), F.col("recipe_id").cast("string").alias("ref"),
        tx.image_key("Image_Name").alias("key"))
    photos = files.where(F.col("file_name").rlike(IMAGE_NAME_PATTERN)).select(
        F.lit("file").alias("kind"), F.col("path").alias("ref"),
        tx.image_key("file_name").alias("key"))
    return recipes.unionByName(photos)


def attach_images_by_key(catalog: DataFrame, files: DataFrame) -> DataFrame:
    """Recipes joined to photos on the normalised key; greatest path per key."""
    photos = (files.where(F.col("file_name").rlike(IMAGE_NAME_PATTERN))
              .select(tx.image_key("file_name").alias("key"), "path")
              .groupBy("key").agg(F.max("path").alias("image_path")))
    recipes = catalog.where(F.col("Image_Name").isNotNull()).select(
        "recipe_id", tx.image_key("Image_Name").alias("key"))
    return recipes.join(photos, "key").select("recipe_id", "key", "image_path")


# ---------------------------------------------------------------------------
# Pixel tensors

# No value inside a tensor is null; saying so spares Spark 150,528 checks per photo.
TENSOR_SCHEMA = T.StructType([
    T.StructField("image_id", T.LongType()),
    T.StructField("data", T.ArrayType(T.FloatType(), containsNull=False)),
    T.StructField("error", T.StringType()),
])


def _nearest_index(size: int, out: int = TENSOR_SIDE) -> np.ndarray:
    # floor((i + 0.5) * size / out) in exact integer arithmetic
    return ((2 * np.arange(out, dtype=np.int64) + 1) * size) // (2 * out)


# ImageNet channel statistics used by the caption-model presets.
IMAGENET_MEAN = (0.485, 0.456, 0.406)
IMAGENET_STD = (0.229, 0.224, 0.225)

# Geometry, scaling and layout of each preprocessing preset.
PRESETS = {
    "classifier": {"geometry": "stretch", "scaling": "symmetric", "layout": "hwc"},
    "cached": {"geometry": "stretch", "scaling": "imagenet", "layout": "chw"},
    "evaluation": {"geometry": "short-side-256-centre-224", "scaling": "imagenet", "layout": "chw"},
}


def decode_rgb(data, height, width, channels):
    """``(uint8 array H x W x 3, None)`` or ``(None, error)`` for one photo."""
    if data is None:
        return None, "no pixel data"
    if channels not in (1, 3, 4):
        return None, f"unsupported channel count {channels}"
    if height is None or width is None or height <= 0 or width <= 0:
        return None, "empty image"
    need = int(height) * int(width) * int(channels)
    if len(data) < need:
        return None, f"pixel data has {len(data)} bytes, expected {need}"
    img = np.frombuffer(data, dtype=np.uint8, count=need).reshape(height, width, channels)
    if channels == 1:
        img = np.repeat(img, 3, axis=2)
    elif channels == 4:
        img = img[:, :, :3]
    return img, None


def resize_nearest(img: np.ndarray, out_h: int, out_w: int) -> np.ndarray:
    """Nearest-neighbour resize: row floor((r + 0.5) h / out_h), likewise columns."""
    return img[_nearest_index(img.shape[0], out_h)][:, _nearest_index(img.shape[1], out_w)]


def _geometry(img: np.ndarray, geometry: str) -> np.ndarray:
    if geometry == "stretch":
        return resize_nearest(img, TENSOR_SIDE, TENSOR_SIDE)
    h, w = img.shape[:2]
    scale = 256 / min(h, w)
    rh, rw = max(TENSOR_SIDE, round(h * scale)), max(TENSOR_SIDE, round(w * scale))
    resized = resize_nearest(img, rh, rw)
    top, left = (rh - TENSOR_SIDE) // 2, (rw - TENSOR_SIDE) // 2
    return resized[top:top + TENSOR_SIDE, left:left + TENSOR_SIDE]


def _scale(img: np.ndarray, scaling: str, layout: str) -> np.ndarray:
    if scaling == "symmetric":
        out = _SCALED_BYTES[img]
    else:
        out = ((img.astype(np.float32) / 255.0 - np.array(IMAGENET_MEAN, np.float32))
               / np.array(IMAGENET_STD, np.float32)).astype(np.float32)
    if layout == "chw":
        out = np.ascontiguousarray(out.transpose(2, 0, 1))
    return out.reshape(-1)


def pixels_to_tensor(data, height, width, channels, preset: str = "classifier"):
    """One photo as 224x224x3 floats in the preset's geometry, scaling and
    layout, or ``(None, error)``. The classifier preset stretches by nearest
    neighbour and scales to [-1, 1], channels last."""
    img, err = decode_rgb(data, height, width, channels)
    if err:
        return None, err
    spec = PRESETS[preset]
    return _scale(_geometry(img, spec["geometry"]), spec["scaling"], spec["layout"]), None


_TENSOR_TYPE = pa.list_(pa.field("element", pa.float32(), nullable=False))


def _tensor_arrow(ids, values, errors):
    flat = np.concatenate(values) if values else np.zeros(0, dtype=np.float32)
    offsets = np.arange(0, len(values) + 1, dtype=np.int32) * TENSOR_VALUES
    return pa.RecordBatch.from_arrays(
        [pa.array(ids, pa.int64()),
         pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat, pa.float32()), type=_TENSOR_TYPE),
         pa.array(errors, pa.string())],
        names=["image_id", "data", "error"])


def _tensor_batches(preset: str, on_error: str, rows_per_output: int = 16):
    zeros = np.zeros(TENSOR_VALUES, dtype=np.float32)

    def run(batches):
        for batch in batches:
            cols = batch.to_pydict()
            ids, values, errors = [], [], []
            for i in range(batch.num_rows):
                tensor, err = pixels_to_tensor(cols["data"][i], cols["height"][i], cols["width"][i],
                                               cols["channels"][i], preset)
                if tensor is None and on_error == "drop":
                    continue
                ids.append(cols["image_id"][i])
                values.append(zeros if tensor is None else tensor)
                errors.append(err)
                if len(ids) == rows_per_output:
                    yield _tensor_arrow(ids, values, errors)
                    ids, values, errors = [], [], []
            if ids:
                yield _tensor_arrow(ids, values, errors)
    return run


def preprocess_images(pixels: DataFrame, preset: str = "classifier", on_error: str = "zeros") -> DataFrame:
    """224x224 RGB float tensors of every photo, in a named preset.

    Runs in Arrow batches inside the tasks that read the pixels; outputs are
    emitted 16 images at a time so a task never holds a large tensor batch.
    Bad images become 150,528 zeros with a non-null ``error``
    (``on_error='zeros'``) or are left out (``on_error='drop'``).
    """
    if preset not in PRESETS or on_error not in ("zeros", "drop"):
        raise ValueError(f"unknown preset {preset!r} or error policy {on_error!r}")
    ship_package(pixels.sparkSession)
    return spread_for_python(pixels.select("image_id", "height", "width", "channels", "data")).mapInArrow(
        _tensor_batches(preset, on_error), TENSOR_SCHEMA)


# ---------------------------------------------------------------------------
# Random resized crops

CROP_ATTEMPTS = 10


def intact_pixels(pixels: DataFrame) -> DataFrame:
    """Photos whose byte buffer holds at least height x width x channels bytes."""
    need = F.col("height").cast("long") * F.col("width") * F.col("channels")
    return pixels.where(F.col("data").isNotNull() & (F.length("data") >= need)
                        & (F.col("height") > 0) & (F.col("width") > 0))


def augment_params(pixels: DataFrame, epochs: int = 10, seed: str = "augment",
                   scale=(0.08, 1.0), ratio=(3 / 4, 4 / 3)) -> DataFrame:
    """A seeded random resized crop box and flip per intact photo and epoch.

    Up to ten draws of area fraction and log aspect ratio; the first box that
    fits is used, else the largest centred box with the ratio clamped.
    """
    import math
    lo_r, hi_r = math.log(ratio[0]), math.log(ratio[1])
    base = intact_pixels(pixels).select(
        "image_id", F.col("height").alias("H"), F.col("width").alias("W"),
        F.explode(F.sequence(F.lit(1), F.lit(epochs))).alias("epoch"))

    def draw(a):
        area = (F.col("H") * F.col("W")).cast("double") * (
            F.lit(scale[0]) + F.lit(scale[1] - scale[0])
            * seeded_uniform(seed + ":area", "image_id", "epoch", a))
        aspect = F.exp(F.lit(lo_r) + F.lit(hi_r - lo_r)
                       * seeded_uniform(seed + ":ratio", "image_id", "epoch", a))
        w = F.round(F.sqrt(area * aspect)).cast("int")
        h = F.round(F.sqrt(area / aspect)).cast("int")
        share = w * h / (F.col("H") * F.col("W"))  # rounding may take a box out of its bounds
        ok = ((w > 0) & (h > 0) & (w <= F.col("W")) & (h <= F.col("H"))
              & (w / h).between(*ratio) & share.between(*scale))
        return F.struct(ok.alias("ok"), h.alias("h"), w.alias("w"), a.alias("a"))

    tries = F.transform(F.sequence(F.lit(0), F.lit(CROP_ATTEMPTS - 1)), draw)
    first = F.try_element_at(F.filter(tries, lambda t: t["ok"]), F.lit(1))
    in_ratio = F.col("W").cast("double") / F.col("H").cast("double")
    fb_w = F.when(in_ratio < ratio[0], F.col("W")).when(
        in_ratio > ratio[1], F.floor(F.col("H") * F.lit(ratio[1])).cast("int")).otherwise(F.col("W"))
    fb_h = F.when(in_ratio < ratio[0], F.floor(F.col("W") / F.lit(ratio[0])).cast("int")).when(
        in_ratio > ratio[1], F.col("H")).otherwise(F.col("H"))
    fb_h = F.least(fb_h, F.col("H"))
    fb_w = F.least(fb_w, F.col("W"))
    with_box = base.withColumn("_t", first).select(
        "image_id", "epoch", "H", "W",
        F.coalesce(F.col("_t.h"), fb_h).alias("crop_h"),
        F.coalesce(F.col("_t.w"), fb_w).alias("crop_w"),
        F.col("_t.a").alias("_a"))
    top = F.when(F.col("_a").isNull(), F.floor((F.col("H") - F.col("crop_h")) / 2)).otherwise(
        F.floor(seeded_uniform(seed + ":top", "image_id", "epoch")
                * (F.col("H") - F.col("crop_h") + 1)))
    left = F.when(F.col("_a").isNull(), F.floor((F.col("W") - F.col("crop_w")) / 2)).otherwise(
        F.floor(seeded_uniform(seed + ":left", "image_id", "epoch")
                * (F.col("W") - F.col("crop_w") + 1)))
    flip = seeded_uniform(seed + ":flip", "image_id", "epoch") < F.lit(0.5)
    return with_box.select(
        "image_id", F.col("epoch").cast("int"), top.cast("int").alias("top"),
        left.cast("int").alias("left"), F.col("crop_h").cast("int"),
        F.col("crop_w").cast("int"), flip.alias("flip"))


def _augmented_batches(rows_per_output: int = 16):
    def run(batches):
        for batch in batches:
            cols = batch.to_pydict()
            ids, epochs, values = [], [], []
            for i in range(batch.num_rows):
                img, err = decode_rgb(cols["data"][i], cols["height"][i], cols["width"][i], cols["channels"][i])
                if err:
                    continue
                top, left = cols["top"][i], cols["left"][i]
                crop = img[top:top + cols["crop_h"][i], left:left + cols["crop_w"][i]]
                if cols["flip"][i]:
                    crop = crop[:, ::-1]
                values.append(_scale(resize_nearest(crop, TENSOR_SIDE, TENSOR_SIDE), "imagenet", "chw"))
                ids.append(cols["image_id"][i])
                epochs.append(cols["epoch"][i])
                if len(ids) == rows_per_output:
                    yield _augmented_arrow(ids, epochs, values)
                    ids, epochs, values = [], [], []
            if ids:
                yield _augmented_arrow(ids, epochs, values)
    return run


def _augmented_arrow(ids, epochs, values):
    flat = np.concatenate(values)
    offsets = np.arange(0, len(values) + 1, dtype=np.int32) * TENSOR_VALUES
    return pa.RecordBatch.from_arrays(
        [pa.array(ids, pa.int64()), pa.array(epochs, pa.int32()),
         pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat, pa.float32()))],
        names=["image_id", "epoch", "data"])


def apply_augmentation(pixels: DataFrame, params: DataFrame) -> DataFrame:
    """Training tensors: each photo cropped, flipped and resized per epoch.

    ``params`` is :func:`augment_params` output; the crop is taken in the
    task, resized to 224x224 and normalised with ImageNet statistics,
    channels first. Joined on ``image_id`` before any bytes are decoded.
    """
    ship_package(pixels.sparkSession)
    rows = params.join(pixels.select("image_id", "height", "width", "channels", "data"), "image_id")
    schema = T.StructType([T.StructField("image_id", T.LongType()), T.StructField("epoch", T.IntegerType()),
                           T.StructField("data", T.ArrayType(T.FloatType()))])
    return spread_for_python(rows).mapInArrow(_augmented_batches(), schema)


# ---------------------------------------------------------------------------
# Encoders run over tensors with ``predict_batch_udf``

def grid_pool_encoder(grid: int = 4, projection: np.ndarray | None = None):
    """Factory for a simple image encoder: mean colour of each grid cell.

    Gives ``grid * grid * 3`` features per image, optionally multiplied by a
    projection matrix. It stands in for a learned encoder with the same
    batch interface (``(batch, 150528) -> (batch, dim)``).
    """
    def make_predict_fn():
        def predict(batch: np.ndarray) -> np.ndarray:
            imgs = batch.reshape(-1, TENSOR_SIDE, TENSOR_SIDE, 3)
            cell = TENSOR_SIDE // grid
            pooled = imgs[:, :cell * grid, :cell * grid, :].reshape(
                -1, grid, cell, grid, cell, 3).mean(axis=(2, 4)).reshape(len(imgs), -1)
            if projection is not None:
                pooled = pooled @ projection
            return pooled.astype(np.float32)
        return predict
    return make_predict_fn


def embed_images(tensors: DataFrame, make_predict_fn, batch_size: int = 32) -> DataFrame:
    """Run a supplied encoder over intact tensors; one embedding per image.

    ``make_predict_fn`` is called once per Python worker and must return a
    function from a ``(batch, 150528)`` float array to ``(batch, dim)``.
    Tensors with an error are skipped.
    """
    from pyspark.ml.functions import predict_batch_udf
    ship_package(tensors.sparkSession)
    encode = predict_batch_udf(make_predict_fn, return_type=T.ArrayType(T.FloatType()),
                               batch_size=batch_size, input_tensor_shapes=[[TENSOR_VALUES]])
    good = tensors.where(F.col("error").isNull())
    return good.select("image_id", encode("data").alias("embedding"))
