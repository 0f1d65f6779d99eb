"""A gated recurrent language model that scores whole documents.

The most frequent words have output vectors of their own, in classes; the
softmax is factored into the class and the word within it. All other words
belong to classes by their ending, and share a class's probability by their
count in the training texts. The network learns from each training text once:
the texts are dealt to rounds, in which tasks train copies of the network on
theirs by truncated backpropagation, and the copies are averaged after each round.
Scoring carries the state from window to window, so a document's score is the
log-likelihood of the whole text.
"""

from __future__ import annotations

from copy import copy
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.hashing import seeded_uniform
from larder.llm.blocks import Words, list_array, text_blocks
from larder.llm.tables import prepare_python, written

HIDDEN, CLASS_WORDS, WORD_CLASSES, ENDINGS = 16, 64, 32, 64
#: Words whose counts every task has at hand; the counts of all others are joined.
COMMON_WORDS = 200_000
#: Training tasks get about this many words each in a round.
TASK_WORDS, ROUNDS = 1_000_000, 3
#: A task's texts are read in parallel streams of about STREAM_WORDS words.
MIN_STREAMS, MAX_STREAMS, STREAM_WORDS, WINDOW, RATE = 32, 256, 4000, 16, 0.01
#: Networks are averaged in this many parts.
WEIGHT_PARTS = 16
#: Texts that are scored side by side, and tokens that a task gathers before it scores them.
SCORED_TOGETHER, GATHERED_TOKENS = 1024, 6_000_000
SMOOTHING = 0.1
END = 0  # the token after a text's last word


def endings(words: Words) -> np.ndarray:
    """A class for each word by its last two bytes."""
    data = words.block.data
    last, before = data[words.ends - 1].astype(np.int64), data[np.maximum(words.ends - 2, words.starts)]
    return (last * 31 + before * 7) % ENDINGS


def count_tokens(texts: DataFrame) -> DataFrame:
    """``token, ending, count`` of all words of the one text column, and of the end of each text."""
    prepare_python(texts.sparkSession)

    def count(batches):
        parts: list[tuple] = []
        for batch in batches:
            yield _tokens([np.zeros(1, np.uint64)], [np.zeros(1, np.int64)], [np.array([batch.num_rows])])
            for block in text_blocks(batch.column(0)):
                words = block.lower().words()
                token, first, times = np.unique(words.hashes(), return_index=True, return_counts=True)
                parts.append((token, endings(words)[first], times))
            if sum(len(p[0]) for p in parts) > 2_000_000:
                yield _tokens(*zip(*parts))
                parts = []
        if parts:
            yield _tokens(*zip(*parts))

    return (texts.mapInArrow(count, "token long, ending long, count long").groupBy("token", "ending")
            .agg(F.sum("count").alias("count")))


def _tokens(tokens, ending, counts) -> pa.RecordBatch:
    token, first, place = np.unique(np.concatenate(tokens), return_index=True, return_inverse=True)
    total = np.bincount(place, np.concatenate(counts), len(token)).astype(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(token.view(np.int64)), pa.array(np.concatenate(ending)[first]), pa.array(total)],
                                      ["token", "ending", "count"])


@dataclass
class Lexicon:
    """Counts of the common tokens. ``tokens`` is sorted; ``word`` is a token's output number, or -1."""

    tokens: np.ndarray
    counts: np.ndarray
    word: np.ndarray
    word_counts: np.ndarray
    ending_words: np.ndarray
    ending_kinds: np.ndarray
    total: int
    kinds: int

    def ending_log(self) -> np.ndarray:
        """log10 of what a class's counts add up to, with smoothing and one share for unseen words."""
        return np.log10(self.ending_words + SMOOTHING * (self.ending_kinds + 1))

    def look_up(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count and output number of each token; both -1 if it isn't common."""
        at = np.minimum(np.searchsorted(self.tokens, tokens), len(self.tokens) - 1)
        known = self.tokens[at] == tokens
        return np.where(known, self.counts[at], -1), np.where(known, self.word[at], -1)


def build_lexicon(counted: DataFrame) -> Lexicon:
    """The lexicon of a written table of token counts; about ``COMMON_WORDS`` rows reach the driver at most."""
    # counts on a logarithmic scale have few levels: take the most frequent ones that fit, and of the next a share by hash
    level, draw = F.floor(F.log("count") * 200), F.shiftrightunsigned("token", 11) / float(1 << 53)
    last, share, free = -1, 1.0, COMMON_WORDS
    for lower, tokens in sorted(counted.groupBy(level.alias("level")).count().collect(), reverse=True):
        if tokens > free:
            last, share = lower, free / tokens
            break
        free -= tokens
    common = counted.where((level > last) | (level == last) & (draw < share) | (F.col("token") == END)).toPandas()
    common = common.sort_values(["count", "token"], ascending=[False, True], ignore_index=True)
    end = common.token == END
    words = min(CLASS_WORDS * WORD_CLASSES - 1, int((~end).sum()))
    rank = np.where(end, 0, np.cumsum(~end))
    word = np.where(rank <= words, rank, -1)
    chosen = common[word >= 0].assign(word=word[word >= 0]).sort_values("word")
    per = {r["ending"]: r for r in counted.where(F.col("token") != END).groupBy("ending").agg(
        F.sum("count").alias("n"), F.count("*").alias("kinds")).collect()}
    ending_words = np.array([per[i]["n"] if i in per else 0 for i in range(ENDINGS)], np.float64)
    ending_kinds = np.array([per[i]["kinds"] if i in per else 0 for i in range(ENDINGS)], np.float64)
    total, kinds = ending_words.sum(), ending_kinds.sum()
    real = chosen[chosen.token != END]
    np.subtract.at(ending_words, real.ending.to_numpy(), real["count"].to_numpy())
    np.subtract.at(ending_kinds, real.ending.to_numpy(), 1)
    ends = int(common["count"][end].sum())
    sizes = np.zeros(CLASS_WORDS * WORD_CLASSES)
    sizes[chosen.word] = chosen["count"]
    tokens = common.token.to_numpy().view(np.uint64)
    order = np.argsort(tokens)
    return Lexicon(tokens[order], common["count"].to_numpy()[order], word[order], sizes, ending_words, ending_kinds,
                   int(total) + ends, int(kinds) + (ends > 0))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    x = np.exp(-x)
    x += 1
    return np.reciprocal(x, out=x)


class GatedNetwork:
    """One layer of gated recurrent units with a class-factored softmax.

    Symbols are the output words, then the ending classes, then the start of a text.
    """

    START = CLASS_WORDS * WORD_CLASSES + ENDINGS

    def __init__(self, lexicon: Lexicon):
        draw = np.random.default_rng(5)
        words, classes = CLASS_WORDS * WORD_CLASSES, WORD_CLASSES + ENDINGS
        in_class = lexicon.word_counts.reshape(WORD_CLASSES, CLASS_WORDS) + SMOOTHING
        by_class = np.concatenate([lexicon.word_counts.reshape(WORD_CLASSES, -1).sum(axis=1), lexicon.ending_words])
        self.weights = {
            "inputs": draw.normal(0, 0.3, (words + ENDINGS + 1, 3 * HIDDEN)),
            "state": draw.normal(0, HIDDEN ** -0.5, (HIDDEN, 3 * HIDDEN)),
            "class": draw.normal(0, 0.1, (HIDDEN, classes)), "class_bias": np.log((by_class + 1) / (by_class + 1).sum()),
            "word": draw.normal(0, 0.1, (WORD_CLASSES, HIDDEN, CLASS_WORDS)),
            "word_bias": np.log(in_class / in_class.sum(axis=1, keepdims=True)),
        }
        self.weights = {k: w.astype(np.float32) for k, w in self.weights.items()}

    def flat(self) -> np.ndarray:
        return np.concatenate([w.ravel() for w in self.weights.values()])

    def with_weights(self, flat: np.ndarray) -> "GatedNetwork":
        """A network of the same shape with other weights, given in the order of ``flat``."""
        other, at = copy(self), 0
        other.weights = {}
        for name, w in self.weights.items():
            other.weights[name] = flat[at: at + w.size].reshape(w.shape)
            at += w.size
        return other

    def steps(self, symbols: np.ndarray, state: np.ndarray, fresh: np.ndarray | None = None):
        """Run a window (time, text); ``fresh`` marks where the state starts anew. Returns the states and what gradients need."""
        inputs, recurrent = self.weights["inputs"][symbols], self.weights["state"]
        states, kept = np.empty((*symbols.shape, HIDDEN), np.float32), []
        for t, x in enumerate(inputs):
            if fresh is not None:
                state = state * ~fresh[t][:, None]
            carried = state @ recurrent
            gates = _sigmoid(x[:, :2 * HIDDEN] + carried[:, :2 * HIDDEN])
            update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
            new = np.tanh(x[:, 2 * HIDDEN:] + reset * carried[:, 2 * HIDDEN:])
            if fresh is not None:
                kept.append((state, carried, update, reset, new))
            state = new + update * (state - new)
            states[t] = state
        return states, kept

    def log_probability(self, states: np.ndarray, targets: np.ndarray, gradients: dict | None = None):
        """Natural log of each target symbol's probability; with ``gradients``, also the loss's slope by the states."""
        group = np.where(targets < CLASS_WORDS * WORD_CLASSES, targets // CLASS_WORDS,
                         targets - CLASS_WORDS * WORD_CLASSES + WORD_CLASSES)
        row = np.arange(len(targets))
        scores = states @ self.weights["class"]
        scores += self.weights["class_bias"]
        result, slope = self._softmax(scores, group, row, gradients is not None)
        back = None
        if gradients is not None:
            gradients["class"], gradients["class_bias"] = states.T @ slope, slope.sum(axis=0)
            gradients["word"], gradients["word_bias"] = (np.zeros_like(self.weights[k]) for k in ("word", "word_bias"))
            back = slope @ self.weights["class"].T
        order = np.argsort(group.astype(np.int16), kind="stable")
        edges = np.searchsorted(group[order], np.arange(WORD_CLASSES + 1))
        for c in np.flatnonzero(np.diff(edges)):
            at = order[edges[c]: edges[c + 1]]
            own = states[at]
            scores = own @ self.weights["word"][c]
            scores += self.weights["word_bias"][c]
            part, slope = self._softmax(scores, targets[at] % CLASS_WORDS, row[: len(at)], gradients is not None)
            result[at] += part
            if gradients is not None:
                gradients["word"][c], gradients["word_bias"][c] = own.T @ slope, slope.sum(axis=0)
                back[at] += slope @ self.weights["word"][c].T
        return result, back

    @staticmethod
    def _softmax(scores: np.ndarray, target: np.ndarray, row: np.ndarray, slopes: bool):
        if len(scores) and scores.max() > 60:  # else nothing can overflow: biases are log-probabilities
            scores -= scores.max(axis=1, keepdims=True)
        own = scores[row, target]
        np.exp(scores, out=scores)
        total = scores.sum(axis=1)
        if slopes:
            scores /= total[:, None]
            scores[row, target] -= 1
        return own - np.log(total), scores

    def gradients(self, symbols: np.ndarray, targets: np.ndarray, fresh: np.ndarray, state: np.ndarray):
        """Truncated backpropagation through one window. Returns the mean loss's gradients and the last state."""
        states, kept = self.steps(symbols, state, fresh)
        found: dict = {}
        _, back = self.log_probability(states.reshape(-1, HIDDEN), targets.ravel(), found)
        back, later = back.reshape(states.shape), np.zeros_like(state)
        recurrent, slopes = self.weights["state"], np.empty((*symbols.shape, 3 * HIDDEN), np.float32)
        found["state"] = np.zeros_like(recurrent)
        for t in range(len(symbols) - 1, -1, -1):
            before, carried, update, reset, new = kept[t]
            late = back[t] + later
            inner = late * (1 - update) * (1 - new * new)
            slopes[t] = np.concatenate([late * (before - new) * update * (1 - update),
                                        inner * carried[:, 2 * HIDDEN:] * reset * (1 - reset), inner], axis=1)
            through = slopes[t].copy()
            through[:, 2 * HIDDEN:] *= reset
            found["state"] += before.T @ through
            later = (late * update + through @ recurrent.T) * ~fresh[t][:, None]
        found["inputs"] = np.zeros_like(self.weights["inputs"])
        # one number per weight: much faster than adding whole rows
        np.add.at(found["inputs"].reshape(-1), (symbols[..., None] * (3 * HIDDEN) + np.arange(3 * HIDDEN)).ravel(), slopes.ravel())
        for slope in found.values():
            slope /= targets.size
        return found, states[-1]

    def train(self, texts: list[np.ndarray], rate: float = RATE) -> None:
        """One pass of Adam over the symbols of ``texts``, dealt to parallel streams."""
        symbols = np.concatenate(texts)
        begins = np.zeros(len(symbols), bool)
        begins[np.cumsum([0, *(len(t) for t in texts[:-1])])] = True
        inputs = np.where(begins, self.START, np.roll(symbols, 1))
        streams = int(np.clip(len(symbols) // STREAM_WORDS, MIN_STREAMS, MAX_STREAMS))
        length = -(-len(symbols) // streams)
        # the last stream is filled up from the beginning
        cut = [np.resize(x, (streams, length)).T for x in (inputs, symbols, begins)]
        state = np.zeros((streams, HIDDEN), np.float32)
        mean, square = ({k: np.zeros_like(w) for k, w in self.weights.items()} for _ in range(2))
        for n, t in enumerate(range(0, length, WINDOW), 1):
            found, state = self.gradients(*(x[t: t + WINDOW] for x in cut), state)
            for k, g in found.items():
                np.clip(g, -1, 1, out=g)
                mean[k] += 0.1 * (g - mean[k])
                g *= g
                g -= square[k]
                g *= 0.01
                square[k] += g
                step = np.sqrt(np.divide(square[k], 1 - 0.99 ** n, out=g), out=g)
                step += 1e-6
                change = mean[k] / (1 - 0.9 ** n)
                change *= rate
                change /= step
                self.weights[k] -= change

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        """Natural log-likelihood of each whole text, given as symbols."""
        lengths = np.array([len(t) for t in texts])
        result, longest_first = np.zeros(len(texts)), np.argsort(-lengths, kind="stable")
        for part in range(0, len(texts), SCORED_TOGETHER):
            members = longest_first[part: part + SCORED_TOGETHER]
            state = np.zeros((len(members), HIDDEN), np.float32)
            previous = np.full(len(members), self.START)
            for t in range(0, lengths[members[0]], WINDOW):
                members = members[lengths[members] > t]
                state, previous = state[: len(members)], previous[: len(members)]
                targets = np.full((WINDOW, len(members)), -1)
                for i, text in enumerate(members):
                    piece = texts[text][t: t + WINDOW]
                    targets[: len(piece), i] = piece
                inputs = np.concatenate([previous[None], targets[:-1]])
                states, _ = self.steps(inputs, state)
                inside = targets >= 0
                scores = np.zeros(targets.shape)
                scores[inside] = self.log_probability(states[inside], targets[inside])[0]
                result[members] += scores.sum(axis=0)
                state, previous = states[-1], targets[-1]
        return result


def _symbols(batch: pa.Array, lexicon: Lexicon):
    """Per block of texts: tokens with the ends of texts put in, their counts, symbols, and where each text begins."""
    for block in text_blocks(batch):
        words = block.lower().words()
        at = np.arange(len(words)) + words.documents()
        bounds = words.bounds + np.arange(len(words.bounds))
        tokens, ending = np.full(bounds[-1], END, np.uint64), np.zeros(bounds[-1], np.int64)
        tokens[at], ending[at] = words.hashes(), endings(words)
        counts, word = lexicon.look_up(tokens)
        yield tokens, counts, np.where(word >= 0, word, ending + CLASS_WORDS * WORD_CLASSES), bounds


def _average(copies: pa.Table) -> pa.Table:
    """The mean of the same part of several networks, by the words that each has learned from."""
    words = copies.column("words").to_numpy()
    mean = sum(w.values.to_numpy().astype(np.float64) * (n / words.sum()) for w, n in zip(copies.column("weights"), words))
    return pa.table({"part": copies.column("part")[:1], "team": copies.column("team")[:1], "words": pa.array([words.sum()]),
                     "weights": pa.array([mean.astype(np.float32)])})


def fit_network(texts: DataFrame, lexicon: Lexicon) -> GatedNetwork:
    """Train on all of ``texts`` (``id, text``), each once. Rounds of parallel copies end in their average."""
    spark = texts.sparkSession
    copies = max(1, round(lexicon.total / ROUNDS / TASK_WORDS))
    teams = int(np.ceil(np.sqrt(copies)))  # copies are averaged in teams first, so that no task holds all
    texts = texts.select("text", seeded_uniform("language model", "id", "text").alias("draw"))
    network, words = GatedNetwork(lexicon), spark.sparkContext.broadcast(lexicon)
    schema = "part int, team int, words long, weights array<float>"
    for number in range(ROUNDS):
        shared = spark.sparkContext.broadcast(network)

        def train(batches, shared=shared, rate=RATE / (1 + number)):
            # a copy, as later tasks of this process start from the shared network too
            network, texts, used, total = shared.value.with_weights(shared.value.flat()), [], 0, 0
            for batch in batches:
                for _, _, symbols, bounds in _symbols(batch.column(0), words.value):
                    texts += np.split(symbols, bounds[1:-1])
                    used += len(symbols)
                    total += len(symbols)
                    if used > 2 * TASK_WORDS:  # bounds what a task holds, not what it learns from
                        network.train(texts, rate)
                        texts, used = [], 0
            if texts:
                network.train(texts, rate)
            if total:
                team = TaskContext.get().partitionId() % teams
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(WEIGHT_PARTS), pa.int32()), pa.array([team] * WEIGHT_PARTS, pa.int32()),
                     pa.array([total] * WEIGHT_PARTS), pa.array(np.array_split(network.flat(), WEIGHT_PARTS))],
                    ["part", "team", "words", "weights"])

        own = texts.where(F.floor(F.col("draw") * ROUNDS) == number)
        trained = (own.repartition(copies, "draw").sortWithinPartitions("draw").select("text").mapInArrow(train, schema)
                   .groupBy("part", "team").applyInArrow(_average, schema).groupBy("part").applyInArrow(_average, schema)
                   .orderBy("part").collect())
        if trained:
            network = network.with_weights(np.concatenate([r["weights"] for r in trained]).astype(np.float32))
    return network


def score_documents(docs: DataFrame, learn: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every whole text after learning from the rows where ``learn`` holds.

    A-Z are lower-cased; words are separated by ASCII white space, and each text
    ends with one more token. Returns ``id, learned, n_tokens, n_known,
    train_tokens, base_score, score``: the scores are log10 probabilities under
    smoothed word counts and under the network. A null text counts as empty,
    which is an end alone. With nothing to learn from, all words are unseen.
    Rows are scored one by one, repeated ones too; other columns are never read.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_column), F.lit("")).alias("text")
    learned = docs.where(learn).select(F.col(id_column).alias("id"), text)
    counted = written(count_tokens(learned.select("text")), "token-counts")
    lexicon = build_lexicon(counted)
    if not lexicon.total:
        lexicon = Lexicon(np.zeros(1, np.uint64), np.zeros(1), np.zeros(1, int), np.zeros(CLASS_WORDS * WORD_CLASSES),
                          np.zeros(ENDINGS), np.zeros(ENDINGS), 0, 0)
    network = fit_network(learned, lexicon)
    model = spark.sparkContext.broadcast((lexicon, network))
    kind = docs.schema[id_column].dataType.simpleString()

    def score_texts(parts: list[tuple]) -> pa.RecordBatch:
        ids, learned, texts, n_known, base, rest, rare, rare_counts = zip(*parts)
        texts, rest = [t for part in texts for t in part], np.concatenate(rest)
        return pa.RecordBatch.from_arrays(
            [pa.concat_arrays(ids), pa.concat_arrays(learned), pa.array([len(t) for t in texts], pa.int64()),
             pa.array(np.concatenate(n_known)), pa.array(np.concatenate(base)),
             pa.array(rest + model.value[1].score(texts) / np.log(10)),
             list_array(pa.array(np.concatenate(rare).view(np.int64)), np.concatenate(rare_counts))],
            ["id", "learned", "n_tokens", "n_known", "base", "total", "rare"])

    def score(batches):
        lexicon = model.value[0]
        class_log = lexicon.ending_log()
        parts, gathered = [], 0
        for batch in batches:
            row = 0
            for tokens, counts, symbols, bounds in _symbols(batch.column(2), lexicon):
                begins = bounds[:-1]
                logs = np.where(counts >= 0, np.log10(np.maximum(counts, 0) + SMOOTHING), 0)
                tail = symbols - CLASS_WORDS * WORD_CLASSES
                sums = [np.add.reduceat(x, begins) for x in (
                    (counts > 0).astype(np.int64), logs, np.where(tail >= 0, logs - class_log[np.maximum(tail, 0)], 0))]
                parts.append((batch.column(0).slice(row, len(begins)), batch.column(1).slice(row, len(begins)),
                              np.split(symbols.astype(np.int32), bounds[1:-1]), *sums, tokens[counts < 0],
                              np.add.reduceat((counts < 0).astype(np.int64), begins)))
                gathered, row = gathered + len(tokens), row + len(begins)
                if gathered > GATHERED_TOKENS:
                    yield score_texts(parts)
                    parts, gathered = [], 0
        if parts:
            yield score_texts(parts)

    scored = written(docs.select(F.col(id_column).alias("id"), F.coalesce(learn, F.lit(False)).alias("learned"), text)
                     .mapInArrow(score, f"id {kind}, learned boolean, n_tokens long, n_known long, base double, "
                                        "total double, rare array<long>"), "scored")
    # rows are told apart by their place in the written table, as ids may repeat
    place = F.struct(F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))
    scored = scored.withColumn("place", F.xxhash64(place))
    rare = scored.select("place", F.explode("rare").alias("token")).join(counted.select("token", "count"), "token", "left")
    found = rare.groupBy("place").agg(F.count("count").alias("found"), F.sum(
        F.log10(F.coalesce("count", F.lit(0)) + SMOOTHING)).alias("logs"))
    logs = F.coalesce("logs", F.lit(0.0))
    scale = float(np.log10(lexicon.total + SMOOTHING * (lexicon.kinds + 1)))
    return scored.join(found, "place", "left").select(
        "id", "learned", "n_tokens", (F.col("n_known") + F.coalesce("found", F.lit(0))).alias("n_known"),
        F.lit(lexicon.total).cast("long").alias("train_tokens"),
        (F.col("base") + logs - F.col("n_tokens") * scale).alias("base_score"), (F.col("total") + logs).alias("score"))
