"""Corpus operators against direct computations on small, made-up documents with odd rows."""

import random
import time
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from larder.llm import (decontamination, exact_dedup, gated_lm, language_id, licenses, line_dedup, mixing, simhash,
                        substring_dedup, suffix_arrays)
from larder.llm.blocks import text_blocks
from larder.llm.components import connected_components
from larder.session import scratch_path

SCHEMA = "doc_id long, text string, lang string, source string, id long, word string, cuts string"


def sentence(draw, words):
    return " ".join("".join(draw.choice("abcdefghij") for _ in range(draw.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: unique, copied, nearly copied, with shared passages, empty, null and very long."""
    draw = random.Random(3)
    passage = sentence(draw, 60)
    own = [sentence(draw, n) for n in (3, 49, 50, 51, 120, 200, 400)]
    near = own[6].split()
    near[200] = "changed"
    return [None, "", " \n\t ", *own, own[5], own[5], " ".join(near), f"{own[1]} {passage} {own[0]}",
            f"{passage}\n{own[2]}", f"{own[4]}  {passage}", "Ünïcode wörds — and more", sentence(draw, 30_000), "word", "word"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "xx", f"s{i % 3}", 0, "clash", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df, name="id"):
    return {r[name]: r for r in df.collect()}


def split(text):
    return (text or "").encode().split()


def shared_runs(texts, size=50):
    """Documents by run of words."""
    holders = defaultdict(set)
    for i, text in enumerate(texts):
        words = split(text)
        for k in range(len(words) - size + 1):
            holders[tuple(words[k: k + size])].add(i)
    return holders


def test_blocks_find_the_words_of_each_text(texts):
    for limit in (1, 200, 1 << 20):
        found = []
        for block in text_blocks(pa.array(texts), limit):
            words = block.words()
            parts = [block.data[a:b].tobytes() for a, b in zip(words.starts, words.ends)]
            found += [parts[a:b] for a, b in zip(words.bounds, words.bounds[1:])]
            assert len(set(zip(parts, words.hashes().tolist()))) == len(set(parts)) == len(set(words.hashes().tolist()))
        assert found == [split(t) for t in texts]


def test_connected_components(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 199), (199, 200)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 1 for i in range(2, 41)} | {i: 100 for i in range(101, 140)} | {200: 199}


@pytest.mark.parametrize("digest", [exact_dedup.text_digest, lambda text: F.substring(F.sha2(text, 256), 1, 1)])
def test_exact_duplicates(spark, docs, texts, digest):
    """The second digest is one hex digit: whole texts must then tell different texts apart."""
    path = scratch_path(spark, "test-docs")
    docs.write.parquet(path)
    found = by_id(exact_dedup.exact_duplicates(spark, path, scratch_path(spark, "test-registry"), digest=digest))
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[t or ""].append(i)
    for i, t in enumerate(texts):
        group = groups[t or ""]
        assert (found[i].keep_id, found[i].group_size, found[i].kept) == (max(group), len(group), i == max(group))


def test_registry_keeps_its_state_between_runs(spark, docs):
    path, registry = scratch_path(spark, "test-docs"), scratch_path(spark, "test-registry")
    docs.where("doc_id < 10").write.parquet(path)
    first = exact_dedup.register_files(spark, path, docs.schema, registry)
    assert first.agg(F.sum("group_size")).first()[0] == 10
    docs.where("doc_id >= 10").write.mode("append").parquet(path)
    both = exact_dedup.register_files(spark, path, docs.schema, registry)
    assert both.agg(F.sum("group_size")).first()[0] == docs.count()
    assert both.agg(F.max("group_size")).first()[0] == 3


def test_line_dedup_keeps_one_copy_of_lines_on_many_sites(spark):
    rows = [(i, f"own {i}\n everywhere \n\nfew" if i % 10 < 5 else f"own {i}\neverywhere", f"site{i % 10}") for i in range(40)]
    rows += [(40, None, "site1"), (41, "", None), (42, "everywhere", None), (None, "everywhere\nx", "site2"), (42, "everywhere", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = sorted(line_dedup.remove_boilerplate(docs, min_sites=6).collect(), key=lambda r: (r.doc_id is None, r.doc_id))
    assert found[0].text == rows[0][1] and len(found) == len(rows)
    assert found[1].text == "own 1\n\nfew" and found[9].text == "own 9"
    assert [r.text for r in found[40:]] == [None, "", "", "", "x"]
    assert line_dedup.remove_boilerplate(docs.limit(0)).count() == 0


def test_line_dedup_ignores_all_white_space_around_lines(spark):
    ends = ["\r", "\t", " \x0b", "\x0c "]
    rows = [(i, f"everywhere{ends[i % 4]}\n\r\nown {i}\r", f"site{i}") for i in range(12)]
    found = by_id(line_dedup.remove_boilerplate(spark.createDataFrame(rows, "doc_id int, text string, source string")), "doc_id")
    assert found[0].text == rows[0][1] and all(found[i].text == f"\r\nown {i}\r" for i in range(1, 12))


def test_line_dedup_keeps_the_order_of_very_many_lines(spark):
    shared = [f"shared {i}" for i in range(40_000)]
    rows = [(i, "\n".join(x for k, line in enumerate(shared) for x in ((line, f"own {i} {k}") if k % 1000 == 0 else (line,))), f"s{i}") for i in range(12)]
    found = by_id(line_dedup.remove_boilerplate(spark.createDataFrame(rows, "doc_id int, text string, source string").repartition(4)), "doc_id")
    assert found[0].text == rows[0][1]
    assert all(found[i].text == "\n".join(f"own {i} {k}" for k in range(0, 40_000, 1000)) for i in range(1, 12))


def edits(a, b):
    """Fewest edits between a and any part of b."""
    row = [0] * (len(b) + 1)
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j - 1] + (x != y), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_benchmark_passages_within_the_edit_budget(spark, docs):
    draw = random.Random(8)
    items = [sentence(draw, n) for n in (12, 25, 40)] + ["too short", None]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    rows, expected = [], {}
    for i in range(60):
        item = i % 3
        letters = list(items[item])
        for _ in range(i // 5):
            place = draw.randrange(len(letters))
            letters[place: place + draw.randint(0, 1)] = draw.choice(["", "z", "zz"])
        text = f"{sentence(draw, 20)} {''.join(letters).upper()}\n{sentence(draw, 20)}"
        rows.append((i, text, None))
        best = edits(items[item], " ".join(text.lower().split()))
        if best <= int(len(items[item]) * decontamination.EDIT_SHARE):
            expected[i, item] = best
    rows += [(60, None, None), (61, "", None), (62, items[0], None), (62, items[0], None)]
    changed = spark.createDataFrame(rows, "doc_id long, text string, item_id string")
    found = decontamination.find_passages(changed, benchmark).collect()
    assert {(r.doc_id, r.item_id): r.edits for r in found} == expected | {(62, 0): 0}
    assert len(found) == len(expected) + 2 and 5 < len(expected) < 55
    clean = decontamination.drop_contaminated(changed, benchmark)
    assert clean.columns == changed.columns
    assert {r.doc_id for r in clean.collect()} == set(range(62)) - {i for i, _ in expected}
    assert decontamination.find_passages(docs, benchmark.limit(0)).count() == 0


def test_short_benchmark_items_must_be_copied_word_for_word(spark):
    items = ["What is two plus two?", "two plus", "Yes.", "", '"Name the 3 colours!"']
    texts = ["x. WHAT is two, plus two? 4", "what is two plus twoo", "two plus", "two plus two", "yes", "oh yes", "name the 3 colours", None, "is two plus two what"]
    frames = [spark.createDataFrame(list(enumerate(x)), f"{name} int, text string") for name, x in (("doc_id", texts), ("item_id", items))]
    found = decontamination.find_passages(*frames).collect()
    assert {(r.doc_id, r.item_id, r.edits) for r in found} == {(0, 0, 0), (2, 1, 0), (4, 2, 0), (6, 4, 0)} and len(found) == 4
    assert {r.doc_id for r in decontamination.drop_contaminated(*frames).collect()} == {1, 3, 5, 7, 8}


def test_alignments_side_by_side():
    draw = random.Random(5)
    passages = ["".join(draw.choices("abcd ", k=draw.randint(40, 90))) for _ in range(300)]
    regions, expected = [], []
    for passage in passages:
        letters = list(passage)
        for _ in range(draw.randint(0, 5)):
            letters[draw.randrange(len(letters))] = draw.choice(["", "z", "zz"])
        region = ("".join(draw.choices("efgh", k=5)) + "".join(letters)).ljust(len(passage) + 16, "e")[: len(passage) + 16]
        regions.append(region)
        expected.append(min(4, edits(passage, region)))
    codes = [[np.frombuffer(x.encode(), np.uint8) for x in part] for part in (passages, regions)]
    assert np.minimum(decontamination.aligned_edits(*codes, 3), 4).tolist() == expected


def test_items_with_a_common_opening_cost_little():
    """Made-up exam questions that open alike, and a text that has the opening many times."""
    draw = random.Random(7)
    opening = sentence(draw, 16)
    index = decontamination.PassageIndex([(i, f"{opening} {sentence(draw, 6)}") for i in range(200)])
    took = []
    for times in (20, 80):
        block = next(text_blocks(pa.array([" ".join(f"{opening} {sentence(draw, 9)}" for _ in range(times))])))
        start = time.process_time()
        assert len(list(index.search(block))) == 0
        took.append(time.process_time() - start)
    assert took[1] < 12 * took[0] + 1


def simhash_directly(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i: i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(docs, texts, empty):
    found = by_id(simhash.near_duplicates(docs))
    prints = {i: simhash_directly(t) for i, t in enumerate(texts)}
    assert {i: r.fingerprint % (1 << 64) for i, r in found.items()} == prints
    group = {i: i for i in prints}
    for _ in prints:
        for a, b in combinations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 4:
                group[a] = group[b] = min(group[a], group[b])
    assert {i: r.component_id for i, r in found.items()} == group
    kept = simhash.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(group.values())
    assert simhash.near_duplicates(empty).count() == 0


@pytest.mark.parametrize("max_bits", [1, 4, 5])
def test_vantage_points_lose_no_close_pair(max_bits):
    draw = np.random.default_rng(2)
    points = draw.integers(0, 1 << 63, 3000, np.uint64)
    for _ in range(max_bits):
        points = np.concatenate([points, points[:400] ^ (np.uint64(1) << draw.integers(0, 64, 400).astype(np.uint64))])
    points = np.unique(points)
    root = {int(p): int(p) for p in points}

    def top(x):
        while root[x] != x:
            x = root[x]
        return x

    for segment in simhash.segments(max_bits):
        shard, copies = simhash.shards(points, segment, 2)
        for s in np.unique(shard):
            for a, b in simhash.shard_links(copies[shard == s], segment, 2, max_bits):
                for x, y in zip(a.tolist(), b.tolist()):
                    assert top(x) == top(y) or root.update({top(x): top(y)}) is None
    close = np.argwhere(np.triu(np.bitwise_count(points[:, None] ^ points[None, :]) <= max_bits, 1))
    assert len(close) and all(top(int(points[i])) == top(int(points[j])) for i, j in close)


def test_repeats_are_cut_where_a_smaller_id_has_them(docs, texts, empty):
    holders, found = shared_runs(texts), by_id(substring_dedup.remove_repeats(docs))
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = split(text)
        gone = {k + j for k in range(len(words) - 49) if min(holders[tuple(words[k: k + 50])]) < i for j in range(50)}
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone).decode()
        assert (found[i].n_words, found[i].n_removed, found[i].kept_text) == (len(words), len(gone), kept)
    assert substring_dedup.remove_repeats(empty).count() == 0


def test_a_repeated_id_costs_no_unique_text(spark):
    draw = random.Random(4)
    copied, unique = sentence(draw, 70), sentence(draw, 70)
    docs = spark.createDataFrame([(1, copied), (2, copied), (2, unique)], "doc_id int, text string")
    found = {(r.id, r.n_removed, r.kept_text) for r in substring_dedup.remove_repeats(docs).collect()}
    assert found == {(1, 0, copied), (2, 70, ""), (2, 0, unique)}
    assert {tuple(r) for r in simhash.keep_one_of_each_group(docs).collect()} == {(1, copied), (2, unique)}


def test_suffix_neighbours_show_every_shared_passage(docs, texts, empty):
    holders, found = shared_runs(texts), by_id(suffix_arrays.repeated_spans(docs))
    for i, text in enumerate(texts):
        words = split(text)
        shared = {k + j for k in range(len(words) - 49) if len(holders[tuple(words[k: k + 50])]) > 1 for j in range(50)}
        got = {k for s in found[i].spans for k in range(s.start, s.end)} if i in found else set()
        assert got == shared
    assert suffix_arrays.repeated_spans(empty).count() == 0


def test_frequent_passages_are_found_wherever_they_stand(spark):
    """One made-up text repeats a passage that another has once; a line of 30 texts stands before and after other shared words."""
    draw = random.Random(12)
    passage, line = sentence(draw, 60), sentence(draw, 45)
    texts = [" ".join(f"{passage} {sentence(draw, 5)}" for _ in range(40)), f"{sentence(draw, 9)} {passage}"]
    for _ in range(15):
        before = sentence(draw, 12)
        texts += [f"{sentence(draw, 20)} {before} {line} {sentence(draw, 60)}" for _ in range(2)]
    draw.shuffle(texts)
    holders = shared_runs(texts)
    found = by_id(suffix_arrays.repeated_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")))
    for i, text in enumerate(texts):
        words = split(text)
        shared = {k + j for k in range(len(words) - 49) if len(holders[tuple(words[k: k + 50])]) > 1 for j in range(50)}
        assert {k for s in found[i].spans for k in range(s.start, s.end)} == shared and found[i].n_repeated == len(shared)
        assert all(s.other != i for s in found[i].spans)


def test_license_phrases_and_notices(spark, empty):
    texts = [None, "", "The MIT License. mit\nlicense", "mit-license apache", "This work is licensed under the GNU General "
             "Public License, version 3.", "x " * 5000 + "Licensed under CC BY-NC 4.0.", "the general public", "Apache LICENSE, MIT license"]
    found = by_id(licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")))
    got = [(found[i].n_base, found[i].first_word, found[i].last_word, found[i].base_labels, found[i].labels) for i in range(8)]
    assert got == [(0, None, None, "", ""), (0, None, None, "", ""), (2, 1, 3, "mit", "mit"), (1, 0, 0, "mit", "mit"),
                   (1, 7, 7, "gpl", "gpl,gpl-3.0"), (0, None, None, "", "cc-by-nc-4.0"), (0, None, None, "", ""),
                   (2, 0, 2, "apache,mit", "apache,mit")]
    assert found[5].n_words == 5007 and found[5].spans[0].start == 5000
    assert licenses.scan_licenses(empty).count() == 0


def test_automaton_gives_the_longest_match_at_each_word():
    draw = random.Random(4)
    templates = [("t", " ".join(draw.choice("abc") for _ in range(30))) for _ in range(3)]
    automaton = licenses.LicenseAutomaton({}, templates)
    text = [draw.choice("abcd").encode() for _ in range(300)]
    runs = {tuple(t[i:j]) for t in automaton.texts for i in range(len(t)) for j in range(i + 1, len(t) + 1)}
    longest = {(m.start, m.end) for m in automaton.matches(text)}
    for end in range(1, 300):
        start = next(s for s in range(end + 1) if s == end or tuple(text[s:end]) in runs)
        if end - start >= 2 and tuple(text[start: end + 1]) not in runs:
            assert (start, end) in longest


def test_language_models_tell_made_up_languages_apart(spark, empty):
    draw, rows = random.Random(6), []
    for i in range(300):
        lang, parts = draw.choice([("aa", ["ka", "mo", "ri"]), ("bb", ["sch", "ung", "ein"]), ("cc", ["é", "que", "ou"])])
        rows.append((i, " ".join("".join(draw.choices(parts, k=3)) for _ in range(draw.randint(5, 60))), lang))
    models = language_id.fit_models(spark.createDataFrame(rows[:200], "doc_id int, text string, lang string"))
    odd = [(300, None, "aa"), (301, "", "aa"), (302, "12 !?", None), (303, "xqzzj wvkqx " * 80, None)]
    test = spark.createDataFrame(rows[200:] + odd, "doc_id int, text string, lang string")
    found = by_id(language_id.identify(test, models))
    assert all(found[i].lang_pred == lang and found[i].accepted and 0 <= found[i].score <= 1 for i, _, lang in rows[200:])
    assert [found[i].lang_pred for i in (300, 301, 302)] == ["und"] * 3 and not found[303].accepted
    assert {r.doc_id for r in language_id.keep_known_languages(test, models).collect()} == {r[0] for r in rows[200:]}
    assert by_id(language_id.identify(test, language_id.fit_models(empty)))[250].lang_pred == "und"


def test_a_language_of_one_text_in_many_copies_has_a_model(spark):
    draw = random.Random(2)
    rows = [("la la lu li", "aa")] * 9000 + [(" ".join(draw.choices(["ung", "sch", "ein", "ter"], k=9)), "bb") for _ in range(50)]
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(4)
    models = language_id.fit_models(docs, sample_texts=100)
    assert models.languages == ["aa", "bb"] and language_id.keep_known_languages(docs, models).count() == len(rows)


def test_kneser_ney_probabilities_sum_to_one():
    codes, begins = language_id.ngram_codes(next(text_blocks(pa.array(["some text of some words", "more text"]))))
    assert begins.tolist() == [0, 23, 32]
    grams, counts = np.unique(codes, return_counts=True)
    model = language_id.KneserNey(grams, counts)
    for context in [*(grams >> np.uint32(6)), np.uint32(12345)]:
        assert model.probability((context << np.uint32(6)) + np.arange(64, dtype=np.uint32)).sum() == pytest.approx(1)


def test_shares_respect_caps():
    assert mixing.share_out(150, {"a": 3, "b": 1, "c": 2}, {"a": 40, "b": 100, "c": 100}) == pytest.approx({"a": 40, "b": 110 / 3, "c": 220 / 3})
    assert sum(mixing.share_out(30, {"a": 1, "b": 1}, {"a": 10, "b": 10}).values()) == 20


def test_flow_repeats_only_what_it_must():
    flow = mixing.route_words({("a",): 100, ("a", "b"): 100, ("b",): 10}, {"a": 150, "b": 60})
    assert sum(f.get("a", 0) for f in flow.values()) == 150 and sum(f.get("b", 0) for f in flow.values()) == 60
    assert all(sum(f.values()) <= n for f, n in zip(flow.values(), (100, 100, 10)))
    flow = mixing.route_words({("a",): 100, ("a", "b"): 100}, {"a": 50, "b": 180})
    assert flow == {("a",): {"a": 50}, ("a", "b"): {"a": 0, "b": 180}}


def test_mix_reaches_its_quotas(spark, empty):
    draw = random.Random(9)
    rows = [(i, " ".join(["w"] * draw.randint(0, 60)), draw.choice(["p", "q", "q", None])) for i in range(500)] + [(500, None, "p")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string")
    mixed = mixing.mix_sources(docs, mixing.weighted_quotas(), F.array("source"))
    found = mixed.collect()
    taken, target = Counter(), {}
    for r in found:
        taken[r.source] += r.mix_size * r.mix_uses
        target[r.source] = r.mix_target
    assert len(found) == 501 and max(r.mix_uses for r in found) <= 2
    assert all(abs(taken[s] - t) <= 2 for s, t in target.items()) and len(target) == 3
    assert sorted(found) == sorted(mixed.collect())
    assert mixing.mix_sources(empty, mixing.weighted_quotas(), F.array("source")).count() == 0


@pytest.mark.parametrize("seed", ["a", "b", "c", "d"])
def test_mix_fills_what_a_very_long_document_leaves_open(spark, seed):
    rows = [(i % 900, " ".join(["w"] * 200)) for i in range(1000)] + [(1000, " ".join(["w"] * 100_000))]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    found = mixing.mix_sources(docs, lambda sizes: {"s": 150_000}, F.array(F.lit("s")), seed=seed).collect()
    assert sum(r.mix_size * r.mix_uses for r in found) == 150_000
    assert len({(r.doc_id, r.mix_uses) for r in found}) == 901  # rows that repeat an id and text are drawn together


def test_network_slopes_match_differences():
    lexicon = gated_lm.Lexicon(np.zeros(1, np.uint64), np.zeros(1), np.zeros(1, int),
                               np.ones(gated_lm.CLASS_WORDS * gated_lm.WORD_CLASSES), np.ones(gated_lm.ENDINGS), np.ones(gated_lm.ENDINGS), 1, 1)
    network, draw = gated_lm.GatedNetwork(lexicon), np.random.default_rng(1)
    network.weights = {k: w.astype(np.float64) for k, w in network.weights.items()}
    symbols = draw.integers(0, network.START, (5, 3))
    targets, fresh, state = np.roll(symbols, -1, axis=0), np.zeros((5, 3), bool), np.zeros((3, gated_lm.HIDDEN))
    fresh[2, 1] = True
    found, _ = network.gradients(symbols, targets, fresh, state)

    def loss():
        states, _ = network.steps(symbols, state, fresh)
        return -network.log_probability(states.reshape(-1, gated_lm.HIDDEN).astype(np.float64), targets.ravel())[0].mean()

    for name, slopes in found.items():
        for place in np.argsort(-np.abs(slopes).ravel())[:3]:
            weights = network.weights[name].reshape(-1)
            before = weights[place]
            weights[place] = before + 0.01
            high = loss()
            weights[place] = before - 0.01
            low = loss()
            weights[place] = before
            assert (high - low) / 0.02 == pytest.approx(slopes.ravel()[place], rel=0.02, abs=1e-5)


def test_network_learns_from_every_text_of_a_large_corpus(spark):
    texts = spark.createDataFrame([(i, f"word{i} " * 40) for i in range(20)], "id int, text string")
    lexicon = gated_lm.build_lexicon(gated_lm.count_tokens(texts.select("text")).cache())
    lexicon.total = 200_000_000  # as if these were some of very many texts
    before, after = (n.weights["inputs"] for n in (gated_lm.GatedNetwork(lexicon), gated_lm.fit_network(texts, lexicon)))
    assert (before != after).any(axis=1)[1:21].all()


def test_document_scores(spark, texts, docs, empty):
    found = by_id(gated_lm.score_documents(docs, F.col("doc_id") % 2 == 0))
    tokens = [[*(t or "").encode().lower().split(), None] for t in texts]
    counts = Counter(w for i, t in enumerate(tokens) if i % 2 == 0 for w in t)
    total, kinds = sum(counts.values()), len(counts)
    for i, t in enumerate(tokens):
        base = sum(np.log10((counts[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in t)
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(t), sum(counts[w] > 0 for w in t), total)
        assert found[i].base_score == pytest.approx(base) and found[i].score < 0
    assert gated_lm.score_documents(empty, F.lit(True)).count() == 0


def test_lexicon_of_more_equally_frequent_words_than_it_holds(spark, monkeypatch):
    monkeypatch.setattr(gated_lm, "COMMON_WORDS", 500)
    words = " ".join(f"w{i}" for i in range(3000))
    docs = spark.createDataFrame([(0, words), (1, "w1 w2 new")], "doc_id int, text string")
    found = by_id(gated_lm.score_documents(docs, F.col("doc_id") == 0))
    assert (found[0].n_known, found[1].n_known, found[1].train_tokens) == (3001, 3, 3001)
    base = [np.log10((n + 0.1) / (3001 + 0.1 * 3002)) for n in (1, 0)]
    assert found[1].base_score == pytest.approx(3 * base[0] + base[1]) and found[0].base_score == pytest.approx(3001 * base[0])
