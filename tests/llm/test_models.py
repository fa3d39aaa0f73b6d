"""The trained and estimated models against short plain versions of their formulas."""

from __future__ import annotations

import random

import numpy as np
import pytest

from riverbend.llm import html_text, language, quality

STATES = language.STATES


def plain_network(net: language.Network, data: bytes) -> np.ndarray:
    """Language probabilities at each byte, one byte after the other."""
    sigmoid = lambda x: 1 / (1 + np.exp(-x))
    scores = np.tile(net.bias.astype(float), (len(data), 1))
    for way, order in enumerate([range(len(data)), reversed(range(len(data)))]):
        h = np.zeros(STATES)
        for t in order:
            given, own = net.inputs[way][data[t]], h @ net.states[way]
            update = sigmoid(given[:STATES] + own[:STATES])
            reset = sigmoid(given[STATES : 2 * STATES] + own[STATES : 2 * STATES])
            candidate = np.tanh(given[2 * STATES :] + reset * own[2 * STATES :])
            h = update * h + (1 - update) * candidate
            scores[t] += h @ net.output[way]
    found = np.exp(scores)
    return found / found.sum(1, keepdims=True)


def test_gradients_equal_finite_differences():
    net = language.start_network(["a", "b", "c"], seed=5)
    for weights in (net.inputs, net.states, net.output):
        weights[:] = [w.astype(float) for w in weights]
    net.bias = np.array([0.1, -0.2, 0.3])
    texts, labels = [b"some text", b"other one", b"third  at"], np.array([2, 0, 1])
    loss = lambda: -np.mean([np.log(plain_network(net, t)[:, own]) for t, own in zip(texts, labels)])
    found = language.training_step(net, np.array([list(t) for t in texts], "uint8").T, labels)
    draw = random.Random(3)
    for weights, gradient in zip(net.weights(), found):
        for _ in range(12):
            at = tuple(draw.randrange(n) for n in weights.shape)
            if weights.shape[0] == 256:
                at = (draw.choice(texts[0]), at[1])
            kept, ends = weights[at], []
            for step in (1e-5, -1e-5):
                weights[at] = kept + step
                ends.append(loss())
            weights[at] = kept
            assert gradient[at] == pytest.approx((ends[0] - ends[1]) / 2e-5, rel=1e-3, abs=1e-7)


def test_texts_scored_together_equal_texts_scored_alone():
    net = language.start_network(["a", "b"], seed=6)
    texts = ["x", "Hello World", "é" * 90, "long text " * 60, "y" * language.SPAN]
    for text, found in zip(texts, language.probabilities(net, texts)):
        data = text.lower().encode()
        spans = [plain_network(net, data[i : i + language.SPAN]) for i in range(0, len(data), language.SPAN)]
        assert found == pytest.approx(np.concatenate(spans).mean(0), abs=1e-4)


def plain_estimates(x: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """Size, centre and covariance of the core of the rows, found step by step."""
    rank = lambda values, share: np.sort(values)[int(np.ceil(share * len(values))) - 1]
    least = np.array(list(quality.FEATURES.values()))
    spread = [(rank(c, 0.75) - rank(c, 0.25)) / 1.35 for c in x.T]
    centre, covariance = np.array([rank(c, 0.5) for c in x.T]), np.diag(np.maximum(spread, least) ** 2)
    for _ in range(quality.STEPS):
        apart = x - centre
        distance = (apart @ np.linalg.inv(covariance) * apart).sum(1)
        core = x[distance <= rank(distance, quality.CORE)]
        centre, plain = core.mean(0), np.cov(core.T, bias=True) * quality.CONSISTENCY
        covariance = plain + np.diag(least**2)
    return len(core), centre, plain


def test_distances_equal_plain_estimates(spark):
    draw = random.Random(21)
    names = "n_words word_chars n_symbols n_dup_lines n_repeat_words least_window greatest_window".split()
    rows = []
    for source, count in (("a", 157), ("b", 41)):
        for i in range(count):
            n = draw.randint(40, 900)
            odd = i % 10 == 0  # a tenth are outliers
            counts = n, int(n * draw.gauss(5 + 3 * odd, 0.5)), draw.randint(0, n // (3 if odd else 30)), draw.randint(0, n // 20), draw.randint(0, n // 8)
            rows.append(("en", source, *counts, draw.getrandbits(60), draw.getrandbits(60)))
    columns = "lang string, source string, " + ", ".join(f"{name} long" for name in names)
    statistics = quality.materialize(spark.createDataFrame(rows, columns), "test-statistics")
    found = {r.least_window: r.distance for r in quality.judge(statistics, quality.peer_limits(statistics)).collect()}

    counts = np.array([r[2:7] for r in rows], float)
    x = np.column_stack([counts[:, 1] / counts[:, 0], *(np.sqrt(counts[:, i] / counts[:, 0]) for i in (2, 3, 4))])
    passed = 100 * counts[:, 4] <= 30 * counts[:, 0]
    _, all_centre, all_covariance = plain_estimates(x[passed])
    for source in "ab":
        own = np.array([r[1] == source for r in rows])
        size, centre, covariance = plain_estimates(x[passed & own])
        share = size / (size + quality.SHARED_TEXTS)
        centre, covariance = share * centre + (1 - share) * all_centre, share * covariance + (1 - share) * all_covariance
        covariance += np.diag(np.array(list(quality.FEATURES.values())) ** 2)
        for row, apart in zip(np.array(rows, object)[own], x[own] - centre):
            assert found[row[7]] == pytest.approx(apart @ np.linalg.inv(covariance) @ apart, rel=1e-6)


# Pages written by hand for the test, with their articles.
HAND_WRITTEN = [
    (
        """<!doctype html><html><head><title>Harbour news</title><style>p { color: red }</style></head><body>
<div id="top-menu"><ul><li><a href="/">Home</a></li><li><a href="/news">News</a></li><li><a href="/sport">Sport</a></li></ul></div>
<article class="post"><h1>Ferry returns to the old harbour</h1>
<p>After eleven years without a regular service, the small ferry between the old harbour and the island will run again from May.</p>
<p>The council agreed on Tuesday to pay for two boats &amp; a new landing stage, which fishermen had asked for since the last storm.</p>
<p>Tickets will cost the same as a bus ride, and children travel free of charge on every weekend of the summer.</p></article>
<div class="comments"><p>Anna: At last!</p><p>Ben: I will believe it when I see it.</p></div>
<footer><p>Copyright Harbour News. <a href="/terms">Terms</a> <a href="/privacy">Privacy</a></p></footer></body></html>""",
        ["Ferry returns to the old harbour", "After eleven years", "two boats & a new landing stage", "every weekend of the summer."],
        ["Sport", "color", "At last", "Copyright"],
    ),
    (
        """<html><body><header><a href="/">Garden notes</a><form><input name="q"><button>Search</button></form></header>
<main><div class="content"><h2>How to prune an apple tree</h2><p>Wait for a dry day in late winter, when the tree has no leaves and the buds are still closed.</p>
<p>Take out dead wood first, then branches that cross each other, and leave the strongest shoots so that light reaches the middle.</p>
<p>Cut just above a bud that points outwards; a clean cut heals faster than a torn one and keeps the bark free of disease.</p></div></main>
<aside class="sidebar"><h3>Related</h3><ul><li><a href="/a">Roses</a></li><li><a href="/b">Hedges</a></li></ul></aside>
<div class="cookie-notice">We use cookies. <button>Accept</button></div><script>track("page")</script></body></html>""",
        ["How to prune an apple tree", "dry day in late winter", "free of disease."],
        ["Search", "Hedges", "cookies", "track"],
    ),
]


def test_articles_of_pages_written_by_hand(spark):
    df = spark.createDataFrame([(i, "u", html) for i, (html, *_) in enumerate(HAND_WRITTEN)], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in html_text.extract_text(df).collect()}
    for i, (_, article, rest) in enumerate(HAND_WRITTEN):
        assert all(part in found[i] for part in article), found[i]
        assert not any(part in found[i] for part in rest), found[i]
