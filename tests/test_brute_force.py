"""Whole-table comparisons with direct Python versions of the rules."""

import math
import os

import numpy as np
import pytest
from larder.plans import evaluation as pe
from larder.sources.tables import load

_WS = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())


def _title_from(path):
    stem = (path or "").rsplit("/", 1)[-1]
    if "." in stem.lstrip("."):
        stem = stem[: stem.rfind(".")]
    out, prev_letter = [], False
    for ch in stem.replace("_", " "):
        out.append((ch.upper() if not prev_letter else ch.lower()) if ch.isalpha() else ch)
        prev_letter = ch.isalpha()
    return "".join(out)


def _enforce(text, path, error):
    if error is not None:
        return text
    body = text or ""
    return body if body.strip(_WS).startswith("TITLE:") else f"TITLE: {_title_from(path)}\n{body}"


@pytest.fixture(scope="module", params=["sf0.01", "odd", "sf0.1"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def test_titles_of_every_generation(spark, tables):
    titled = {r.generation_id: r.text for r in pe.enforce_titles_query(spark, tables).collect()}
    rows = load(spark, tables, "generations").collect()
    assert titled == {r.generation_id: _enforce(r.text, r.image_path, r.error) for r in rows}


def test_structured_recipes_hold_their_laws(spark, tables):
    lines = {r.generation_id: r.lines for r in pe.dedupe_lines_query(spark, tables).collect()}
    for r in load(spark, tables, "generations").collect():
        kept = lines[r.generation_id]
        assert len(set(kept)) == len(kept) and all(x.strip() for x in kept)
        assert set(kept) <= set((r.text or "").split("\n"))
    for r in pe.structure_recipes_query(spark, tables).collect():
        title, ingredients, instructions = r.text.split("\n", 2)
        assert title.startswith("TITLE: ") and ingredients.startswith("INGREDIENTS: ")
        assert instructions.startswith("INSTRUCTIONS: ") and ingredients != "INGREDIENTS: "


def test_perplexity_is_finite(spark, tables):
    for r in pe.perplexity_query(spark, tables).collect():
        assert r.n > 0 and 1.0 <= r.perplexity < float("inf")
