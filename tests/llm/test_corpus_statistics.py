"""Periodic runs, spelling variants and text likelihood against brute force, odd rows included."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from spikelens.llm import likelihood, periodic_runs, spelling


def every_run(words):
    """All runs, by trying every period at every place; the smallest period of a stretch counts."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(6, 4 * period):
                found.setdefault((start, end - start + period), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_of_random_words():
    chance = random.Random(5)
    for _ in range(1500):
        words = []
        for _ in range(chance.randint(1, 8)):
            letters = chance.choice([1, 2, 3, 9])
            words += [chance.randrange(letters) for _ in range(chance.randint(1, 6))] * chance.randint(1, 7)
        assert periodic_runs.periodic_runs(words) == every_run(words)


def test_squares_end_where_a_stretch_repeats_at_once():
    words = list(b"abaabaababaabbbb")
    shortest = {
        (end, period)
        for end in range(len(words))
        for period in range(1, (end + 1) // 2 + 1)
        if words[end + 1 - period : end + 1] == words[end + 1 - 2 * period : end + 1 - period]
    }
    found = set(periodic_runs.squares(words))
    assert found <= shortest
    # What is missing repeats a shorter stretch.
    assert all(any((end, p) in found and period % p == 0 for p in range(1, period)) for end, period in shortest - found)


def one_apart(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def mixture(depth, context, learned, node, bit):
    """Probability of ``bit`` by the recursion of context-tree weighting, and the weight of what was learned."""
    counts = Counter(b for c, n, b in learned if n == node and c.endswith(context))
    estimate = lambda zeros, ones: math.exp(
        math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)
    )
    plain = estimate(counts[0], counts[1])
    told = (counts[bit] + 0.5) / (sum(counts.values()) + 1)
    if len(context) == depth:
        return told, plain, plain
    longer = {c[-len(context) - 1 :] for c, n, _ in learned if n == node and c.endswith(context)}
    below = math.prod(mixture(depth, c, learned, node, bit)[2] for c in longer)
    return told, plain, (plain + below) / 2


def probability(depth, context, learned, node, bit):
    """The chance of ``bit`` after ``context``, from the shortest context to the longest one learned."""
    total, left, chance = 0.0, 1.0, 0.5
    for size in range(depth + 1):
        here = context[len(context) - size :]
        if not any(n == node and c.endswith(here) for c, n, _ in learned):
            break
        told, plain, whole = mixture(depth, here, learned, node, bit)
        chance = total + left * told
        weight = plain / 2 / whole if size < depth else 1.0
        total, left = total + left * weight * told, left * (1 - weight)
    return chance


@pytest.fixture(scope="module", params=[(0, 0), (20, 6), (1000, 1000)])
def scored(spark, request):
    """Scores with no common entries, with some, and with all."""
    texts = ["ab ab  AC", "abba", None, "", "ca\tba ab", "ab zz é"]
    docs = spark.createDataFrame([(i, t, 1.5, "n") for i, t in enumerate(texts)], "doc_id long, text string, score double, n string")
    rows = likelihood.text_likelihood(docs, F.col("doc_id") % 3 != 2, "doc_id", "text", *request.param).collect()
    return texts, {r.doc_id: r for r in rows}


def test_likelihood_is_that_of_the_weighted_tree(scored):
    texts, rows = scored
    depth = likelihood.DEPTH

    def steps(text):
        data = b"\n" * depth + " ".join((text or "").lower().split()).encode() + b"\n"
        for at in range(depth, len(data)):
            for i in range(8):
                yield data[at - depth : at], (1 << i) + (data[at] >> (8 - i)), data[at] >> (7 - i) & 1

    learned = [step for i, text in enumerate(texts) if i % 3 != 2 for step in steps(text)]
    for i, text in enumerate(texts):
        want = sum(math.log10(probability(depth, *(s[0], learned, s[1], s[2]))) for s in steps(text))
        assert rows[i].score == pytest.approx(want, rel=1e-7)
        assert rows[i].bits_per_byte == pytest.approx(-want * math.log2(10) / (len(list(steps(text))) / 8))


def test_likelihood_counts_words(scored):
    texts, rows = scored
    words = {i: [*(t or "").lower().split(), None] for i, t in enumerate(texts)}
    uses = Counter(w for i in words if i % 3 != 2 for w in words[i])
    total = sum(uses.values())
    for i, r in rows.items():
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words[i]), sum(w in uses for w in words[i]), total)
        assert r.base_score == pytest.approx(sum(math.log10((uses[w] + 1) / (total + len(uses) + 1)) for w in words[i]))


def test_chances_of_all_bytes_add_up_to_one():
    """Over every next byte, also after contexts that were never learned."""
    learned = pa.record_batch({"text": ["abc abd", "b b b", "abc"], "learn": [True] * 3})
    counts = {k: n for part in likelihood._counted([learned]) for k, n in zip(*part.to_pydict().values())}
    for context in (b"abc a", b"zzzzb", b"\n\n\n\n\n"):
        start = int.from_bytes(context[::-1], "big") << 8
        keys = sorted({k for k in counts if k >= 0} | {start + byte for byte in range(256)})
        part = pa.table({"key": keys, "n": np.array([counts.get(k, 0) for k in keys])})
        priced = likelihood._priced(part, likelihood._top(likelihood._summary(part)))
        chances = [10**v for k, v in zip(keys, priced["value"].to_pylist()) if k >> 8 == start >> 8]
        assert sum(chances) == pytest.approx(1)
