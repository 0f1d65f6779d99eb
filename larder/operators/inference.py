"""Batch inference with caller-supplied models.

``generate_texts`` runs a caption generator over photo rows with
``mapInPandas``: the model is built once per task from a factory, rows stream
through in Arrow batches, and an exception on one row becomes that row's
``error`` instead of failing the task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from larder.operators.images import pixels_to_tensor
from larder.session import ship_package, spread_for_python

# Decoding settings passed to a generator, by preset name.
DECODING_PRESETS = {
    "title-sampling": {"prompt": "TITLE:", "max_length": 150, "num_beams": 1, "do_sample": True,
                       "no_repeat_ngram_size": 0, "top_p": 0.92, "temperature": 0.7},
    "beam20-titled": {"prompt": "TITLE: INGREDIENTS: INSTRUCTIONS:", "max_length": 400, "num_beams": 20,
                      "do_sample": False, "no_repeat_ngram_size": 3, "top_p": 0.95, "temperature": 0.6},
    "beam10-request": {"prompt": "Generate a recipe. TITLE: INGREDIENTS: INSTRUCTIONS:", "max_length": 400,
                       "num_beams": 10, "do_sample": False, "no_repeat_ngram_size": 1, "top_p": 0.9,
                       "temperature": 1.0},
    "beam20-request": {"prompt": "Generate a recipe. TITLE: INGREDIENTS: INSTRUCTIONS:", "max_length": 400,
                       "num_beams": 20, "do_sample": False, "no_repeat_ngram_size": 2, "top_p": 0.95,
                       "temperature": 0.8},
    "beam10-prose": {"prompt": "Describe the recipe for the dish in this photo.", "max_length": 400,
                     "num_beams": 10, "do_sample": False, "no_repeat_ngram_size": 3, "top_p": 0.9,
                     "temperature": 0.8},
}

GENERATION_SCHEMA = T.StructType([
    T.StructField("image_id", T.LongType()),
    T.StructField("image_path", T.StringType()),
    T.StructField("preset", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("error", T.StringType()),
])


def generate_texts(images: DataFrame, make_generator, preset: str = "beam10-prose", prompt: str | None = None) -> DataFrame:
    """Run a generator over ``(image_id, path, height, width, channels, data)`` rows.

    ``make_generator()`` is called once per task and returns
    ``generate(row, settings) -> str``; ``settings`` is the decoding preset,
    with the caller's ``prompt`` in place of its own if there is one.
    """
    settings = DECODING_PRESETS[preset] | ({"prompt": prompt} if prompt is not None else {})
    return _generate(images, make_generator, {preset: settings})


def generate_for_prompts(images: DataFrame, make_generator, prompts: dict[str, str], preset: str = "beam10-prose") -> DataFrame:
    """As :func:`generate_texts`, once for each named prompt while a photo is at hand; the name replaces the preset's."""
    return _generate(images, make_generator, {name: DECODING_PRESETS[preset] | {"prompt": p} for name, p in prompts.items()})


def _generate(images: DataFrame, make_generator, runs: dict[str, dict]) -> DataFrame:
    def run(batches):
        generate = make_generator()
        for pdf in batches:
            for name, settings in runs.items():
                texts, errors = [], []
                for row in pdf.itertuples(index=False):
                    try:
                        texts.append(generate(row, settings))
                        errors.append(None)
                    except Exception as exc:
                        texts.append(None)
                        errors.append(f"{type(exc).__name__}: {exc}")
                yield pd.DataFrame({"image_id": pdf["image_id"], "image_path": pdf["path"],
                                    "preset": name, "text": texts, "error": errors})

    ship_package(images.sparkSession)
    return spread_for_python(images.select("image_id", "path", "height", "width", "channels", "data")).mapInPandas(
        run, GENERATION_SCHEMA)


_COLOUR_WORDS = ["tomato", "saffron", "basil", "blueberry", "cream", "cocoa"]


def colour_captioner():
    """Factory of a tiny deterministic captioner, standing in for a trained model.

    Titles come from the photo's file name, ingredients from the photo's
    dominant colours; unreadable pixels raise, as a real model would. A prompt
    that names section markers gets those sections, any other gets all three.
    """
    def generate(row, settings) -> str:
        tensor, err = pixels_to_tensor(row.data, row.height, row.width, row.channels)
        if err:
            raise ValueError(err)
        pixels = tensor.reshape(-1, 3)
        mean = pixels.mean(axis=0)
        order = np.argsort(-mean)
        words = [_COLOUR_WORDS[int(i) * 2 + (1 if mean[int(i)] > 0 else 0)] for i in order[:2]]
        stem = (row.path or "").rsplit("/", 1)[-1].rsplit(".", 1)[0].replace("-", " ").replace("_", " ")
        steps = int(settings.get("num_beams", 1))
        sections = {"TITLE:": stem.title(), "INGREDIENTS:": f"{', '.join(words)}, salt",
                    "INSTRUCTIONS:": f"Combine the {words[0]} and {words[1]}. Cook {steps} minutes."}
        asked = [marker for marker in sections if marker in settings["prompt"]] or list(sections)
        return "\n".join(f"{marker} {sections[marker]}" for marker in asked)
    return generate
