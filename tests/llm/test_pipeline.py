"""Every pipeline stage and registered corpus query on small, made-up tables with odd rows."""

import random

import corpus_pipeline
import pytest

from larder.llm import queries
from larder.session import scratch_path

DOCS = ("doc_id long, text string, lang string, source string, n_chars long, id string, word string, cuts string, mix_uses int, "
        "row string, version string, copies int")
QUERIES = ["exact_duplicates_query", "boilerplate_lines_query", "benchmark_passages_query", "near_duplicates_query", "repeated_passages_query",
           "language_query", "licenses_query", "source_mix_query", "document_scores_query", "repeated_spans_query", "manifest_query",
           "filter_audit_query", "packed_sequences_query"]


def write_tables(spark, texts):
    folder = scratch_path(spark, "test-tables")
    rows = [(i, t, None if i % 9 == 0 else "aa", None if i % 11 == 0 else f"s{i % 12}", 1, "clash", "clash", "clash", 0, "clash", "clash", 7)
            for i, t in enumerate(texts)]
    tables = {"documents": (rows + rows[-1:], DOCS), "labels": ([], "doc_id long, quality int, toxic int"),
              "benchmark": ([(1, ITEM), (2, None)], "item_id long, text string")}
    for name, (values, schema) in tables.items():
        spark.createDataFrame(values, schema).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


def prose(draw, words):
    return " ".join("".join(draw.choices(["ka", "mo", "ri", "tu", "le"], k=draw.randint(1, 4))) for _ in range(words))


ITEM = prose(random.Random(1), 25)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(2)
    own = [f"every site has this\n{prose(draw, 80)}" for _ in range(150)]
    return own + [None, "", " \n", "123 !?", own[3], own[3], f"{own[4]} more", f"{prose(draw, 30)} {ITEM} {prose(draw, 30)}", prose(draw, 20_000)]


@pytest.fixture(scope="module")
def tables(spark, texts):
    return write_tables(spark, texts)


@pytest.fixture(scope="module")
def empty_tables(spark):
    folder = write_tables(spark, ["x"])
    spark.createDataFrame([], DOCS).write.parquet(f"{folder}/none/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").write.parquet(f"{folder}/none/{name}.parquet")
    return f"{folder}/none"


def test_stages_drop_what_they_should_and_nothing_else(spark, tables, texts):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        found = stage(spark, docs, tables)
        assert found.columns[: len(docs.columns)] == docs.columns
        kept[name] = {r.doc_id: r for r in found.collect()}
    everyone, n = set(range(len(texts))), len(texts)
    assert everyone - set(kept["language ID"]) == {150, 151, 152, 153}
    lines = kept["line dedup"]
    assert set(lines) == everyone and lines[0].text == texts[0] and all(lines[i].text == texts[i].split("\n")[1] for i in range(1, 150))
    assert lines[150].text is None and lines[n - 1].text == texts[-1]
    near = everyone - set(kept["SimHash near-dedup"])
    assert {154, 155, 151, 152} <= near <= {151, 152, 154, 155, 156}  # a null text stands for the empty ones
    assert everyone - set(kept["benchmark decontamination"]) == {157}
    mix = kept["mixing to target weights"]
    assert set(mix) <= everyone and all(r["_mix_uses"] > 0 and r.mix_uses == 0 for r in mix.values()) and 100 < len(mix)


def test_pipeline_applies_all_stages(spark, tables, empty_tables):
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, tables).collect()}
    assert 80 < len(found) and not {150, 151, 152, 153, 154, 155, 157} & set(found)
    assert not any("every site" in r.text for i, r in found.items() if i)
    assert corpus_pipeline.run(spark, empty_tables).count() == 0


@pytest.mark.parametrize("name", QUERIES)
def test_queries_cover_all_documents(spark, tables, empty_tables, texts, name):
    query = getattr(queries, name)
    found = query(spark, tables)
    ids = [r.doc_id for r in found.select("doc_id").collect()] if "doc_id" in found.columns else None
    if name == "benchmark_passages_query":
        assert ids == [157]
    elif name == "repeated_spans_query":
        assert {3, 4, 154, 155, 156} == set(ids)
    elif name != "filter_audit_query":
        assert set(ids) == set(range(len(texts)))
    assert query(spark, empty_tables).count() == 0
