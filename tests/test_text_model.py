from collections import Counter
from math import exp, log

import pytest

from larder.operators import text_model as tm


def perplexity(tokens, training, size):
    """The model's rule, worked out directly."""
    counts, totals = Counter(), Counter()
    for text in training:
        for i in range(len(text)):
            for n in range(min(i, 2) + 1):
                counts[tuple(text[i - n: i]), text[i]] += 1
                totals[tuple(text[i - n: i])] += 1

    def p(context, token):
        lower = p(context[1:], token) if context else 1 / size
        return (counts[context, token] + lower) / (totals[context] + 1)

    logs = [-log(p(tuple(tokens[max(0, i - 2): i]), tokens[i])) for i in range(1, len(tokens))]
    return exp(sum(logs) / len(logs)) if logs else None


def test_perplexity_reads_the_words_before(spark):
    training = [[3, 5, 6, 5, 6, 7], [3, 5, 6, 2, 2, 2, 2], [9], [], [3, 5, 5]]
    held = [[3, 5, 6, 7], [3, 6, 5, 7], [8, 8], [2] * 9, [3], [], [3, 5, 6, 5, 6, 7] * 90]
    model = tm.fit_text_model(spark.createDataFrame([(x,) for x in training], "tokens array<int>"))
    docs = spark.createDataFrame(list(enumerate(held)), "recipe_id int, tokens array<int>")
    found = {r.recipe_id: r for r in tm.perplexities(docs, model, "recipe_id", 12).collect()}
    assert len(found) == len(held) and found[0].perplexity < found[1].perplexity
    for i, tokens in enumerate(held):
        expected = perplexity(tokens[:400], training, 12)
        assert found[i].n_tokens == max(0, len(tokens[:400]) - 1)
        assert found[i].perplexity == (expected and pytest.approx(expected))


def test_hand_worked_probability(spark):
    model = tm.fit_text_model(spark.createDataFrame([([1, 2, 1, 3],)], "tokens array<int>"))
    found = tm.perplexities(spark.createDataFrame([(0, [1, 2])], "id int, tokens array<int>"), model, "id", 4).first()
    # 2 makes up 1 of 4 words: (1 + 1/4) / 5; after 1 it came once of twice: (1 + 1/4) / 3
    assert found.perplexity == pytest.approx(3 / 1.25)


def test_token_ids(spark):
    docs = spark.createDataFrame([(0, " salt and\n\nPepper"), (1, ""), (2, None)], "id int, text string")
    vocabulary = spark.createDataFrame([(8, "salt"), (5, "salt"), (6, "pepper")], "token_id int, token string")
    assert dict(tm.token_ids(docs, "id", "text", vocabulary).collect()) == {0: [5, 2, 2], 1: [], 2: []}
