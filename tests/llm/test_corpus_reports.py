"""Manifest, filter audit and packing queries against direct computations on small, made-up tables with odd rows."""

import os
import random
import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import permutations

import numpy as np
import pytest
from tokenizers import Tokenizer

from larder.llm import merkle, packing, queries
from larder.session import scratch_path

DOCS = "doc_id long, text string, lang string, source string, n_chars long, id string, root string, steps int"


def made_up_texts(draw):
    """Texts that fail the filters in many ways, with copies, line feeds, odd white space and symbols."""
    words = ["".join(draw.choice("abcdeé") for _ in range(draw.randint(1, 7))) for _ in range(150)]
    texts = [None, "", " \n\t ", "\n", "<|endoftext|> x  <|endoftext|>\n\n y", "ＡＢＣ Ünï code  wörds’s don't I'LL,  so;\r\n"]
    for _ in range(110):
        own = draw.sample(words, draw.choice([3, 20, 150]))
        text = draw.choice([" ", "\n", "  "]).join(draw.choice(own) for _ in range(draw.choice([1, 49, 50, 51, 120, 700])))
        texts.append(text.upper() if draw.random() < 0.2 else text + draw.choice(["", "", " $5", "|"]))
    return texts + draw.choices(texts, k=60) + ["word, " * 9_000]


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(5)
    texts = made_up_texts(draw)
    sources = draw.choices(["a", "b", "é", "B", "", None], [9, 3, 3, 1, 1, 2], k=len(texts)) + ["only"]
    texts.append("one of its source")
    ids = draw.sample(range(10_000), len(texts))
    return [(i, t, draw.choice(["xx", None]), s, draw.choice([None, len(t or "")]), "clash", "clash", 1)
            for i, t, s in zip(ids, texts, sources)]


def write_tables(spark, rows, labels):
    folder = scratch_path(spark, "test-tables")
    spark.createDataFrame(rows, DOCS).repartition(5).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.fixture(scope="module")
def labels(rows):
    draw = random.Random(6)
    return [(r[0], draw.choice([0, 1, None]), draw.choice([0, 1])) for r in rows[::2]] + [(-1, 1, 1)]


@pytest.fixture(scope="module")
def tables(spark, rows, labels):
    return write_tables(spark, rows, labels)


@pytest.fixture(scope="module")
def empty_tables(spark):
    return write_tables(spark, [], [])


def hashed(*values):
    texts = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values]
    return sha256("".join(texts).encode()).hexdigest()


def grow(nodes):
    """Levels of a tree from its leaves to its root."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([sha256("".join(below[i: i + 3]).encode()).hexdigest() for i in range(0, len(below), 3)])
    return levels


@pytest.mark.parametrize("levels", [1, 2, 6])
def test_manifest(spark, tables, rows, monkeypatch, levels):
    """Few levels a stretch make trees of several stretches out of few rows."""
    monkeypatch.setattr(merkle, "LEVELS", levels)
    groups = defaultdict(list)
    for i, text, lang, source, size, *_ in sorted(rows):
        groups[source].append((i, hashed(i, source, lang, size, text),
                               hashed(i, source, lang, size, text if zlib.crc32(str(i).encode()) % 2 else text and text.replace("\n", ""))))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: grow([leaf for _, leaf, _ in groups[s]]) for s in names}
    top = grow([trees[s][-1][0] for s in names])
    found = {r.doc_id: r for r in queries.manifest_query(spark, tables).collect()}
    assert len(found) == len(rows)
    for at, source in enumerate(names):
        for place, (i, leaf, present) in enumerate(groups[source]):
            proof, node = "", present
            for tree, k in ((trees[source], place), (top, at)):
                for nodes in tree[:-1]:
                    run = nodes[k - k % 3: k - k % 3 + 3]
                    before, after = "".join(run[: k % 3]), "".join(run[k % 3 + 1:])
                    proof, node = proof + before + after, sha256((before + node + after).encode()).hexdigest()
                    k //= 3
            r = found[i]
            assert (r.leaf, r.subroot, r.root) == (leaf, trees[source][-1][0], top[-1][0])
            assert (r.proof_sha256, r.folded_root, r.verified) == (sha256(proof.encode()).hexdigest(), node, leaf == present)


def test_manifest_of_rows_that_tie_or_have_no_id(spark, empty_tables):
    leaves = spark.createDataFrame([(None, "a", "x"), (1, "a", "z"), (1, "a", "y"), (1, "a", "y"), (None, None, "w")], "id int, g string, leaf string")
    found = merkle.merkle_proofs(leaves, "g", "id", "leaf").collect()
    root = grow(["w", grow(["x", "y", "y", "z"])[-1][0]])[-1][0]
    assert len(found) == 5 and {r.root for r in found} == {root}
    assert queries.manifest_query(spark, empty_tables).count() == 0


def failures(rows):
    first = {}
    for i, text, *_ in sorted(rows):
        first.setdefault(text or "", i)
    for i, text, _, source, *_ in rows:
        text = text or ""
        words = re.findall(r"[^ \t-\r]+", text)
        yield i, source or "", {x for x, failed in zip("ABCDE", (
            len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            re.search(r"[#$%&*|]", text), first[text] < i)) if failed}


def test_filter_audit(spark, tables, rows, labels, empty_tables):
    good, toxic = {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1}
    parts, expected = defaultdict(list), {}
    for i, part, failed in failures(rows):
        parts[part].append((i, failed))
    for part, docs in parts.items():
        total = Counter()
        for order in permutations("ABCDE"):
            left = docs
            for step, name in enumerate(order, 1):
                gone = [(i, f) for i, f in left if name in f]
                left = [(i, f) for i, f in left if name not in f]
                total[name] += len(gone)
                expected[part, "".join(order), step] = [
                    len(left), len(gone), sum(name in f for _, f in docs) - len(gone), sum(f == {name} for _, f in docs),
                    sum(i in good for i, _ in gone), sum(i in toxic for i, _ in gone), name]
        for key, row in expected.items():
            if key[0] == part:
                row[-1] = total[row[-1]]
    found = queries.filter_audit_query(spark, tables).collect()
    assert {tuple(r[:3]): list(r[3:]) for r in found} == expected and len(found) == 600 * len(parts)
    assert queries.filter_audit_query(spark, empty_tables).count() == 0


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_packed_sequences(spark, tables, rows, tokenizer_path, empty_tables):
    tokenizer, ids = Tokenizer.from_file(tokenizer_path), {}
    for r in rows:
        ids[r[0]] = tokenizer.encode(r[1] or "", add_special_tokens=False).ids + [2]
    places = queries.packed_sequences_query(spark, tables)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in places.collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
        part = np.array(ids[r.doc_id][r.start: r.start + r.length], "<u4")
        assert len(part) == r.length and zlib.crc32(part.tobytes()) == r.ids_crc32
    assert set(pieces) == set(ids)
    for i, found in pieces.items():
        found.sort()
        assert [r.piece for r in found] == list(range(len(found))) and [r.length for r in found[1:]] == [1024] * (len(found) - 1)
        assert [r.start for r in found] == [0, *np.cumsum([r.length for r in found])[:-1]] and sum(r.length for r in found) == len(ids[i])
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [a for a, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 1024
    assert len(sequences) <= -(-sum(map(len, ids.values())) // 1024) + 2
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    whole = {r.sequence_id: r for r in packing.packed_sequences(docs, places.withColumnRenamed("doc_id", "id"), tokenizer_path).collect()}
    assert set(whole) == set(sequences)
    for i, found in pieces.items():
        for r in found:
            assert whole[r.sequence_id].ids[r.offset: r.offset + r.length] == ids[i][r.start: r.start + r.length]
            assert r.offset in whole[r.sequence_id].starts
    assert queries.packed_sequences_query(spark, empty_tables).count() == 0


def test_packing_plan_places_every_piece_once():
    draw = np.random.default_rng(2)
    for counts in (draw.integers(0, 40, 101), np.bincount([30], [90_000], 101).astype(int), np.zeros(101, int)):
        counts[0] = 0
        plan = packing.PackingPlan(counts)
        length = np.repeat(np.arange(101), counts)
        nth = np.concatenate([np.arange(n) for n in counts])
        sequence, offset = plan.places(length, nth)
        order = np.lexsort([offset, sequence])
        sequence, offset, length = sequence[order], offset[order], length[order]
        new = np.diff(sequence, prepend=-1) > 0
        ends = offset + length
        assert (offset[new] == 0).all() and (offset[~new] == ends[:-1][~new[1:]]).all() and (ends <= 100).all()
        assert new.sum() == plan.sequences <= 1.03 * -(-(counts * np.arange(101)).sum() // (90 if counts[30] > 1000 else 100)) + 1


def test_fit_uses_patterns_that_cover_the_counts():
    counts = np.zeros(101, int)
    counts[[50, 60, 25, 15]] = 40, 30, 60, 30
    patterns = packing.full_patterns(counts)
    assert sorted(map(tuple, patterns.tolist())) == [(0, 50, 50), (15, 25, 60), (25, 25, 50)]
    repeats = packing.fit_repeats(patterns, counts)
    used = np.zeros(101)
    np.add.at(used, patterns, repeats[:, None])
    assert used[[60, 15, 25, 50]] == pytest.approx([30, 30, 60, 40], rel=0.01)


def test_encoder_splits_like_the_tokenizer(tokenizer_path, monkeypatch):
    monkeypatch.setattr(packing, "REMEMBERED", 50)
    draw, tokenizer, encoder = random.Random(3), Tokenizer.from_file(tokenizer_path), packing.TextEncoder(tokenizer_path)
    bits = [" ", "  ", "\n", "\t", " ", "\x1c", "\x85", "\r\n", "a", "b's", "é", "½", "12", ",", ".", "'", "'ll", "日本", "🙂", "<|endoftext|>"]
    for _ in range(3000):
        text = "".join(draw.choices(bits, k=draw.randint(0, 25)))
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
