"""Language identification with a bidirectional gated recurrent network over bytes.

Two recurrent layers read the UTF-8 bytes of a text forwards and backwards.
From both states, every position gets a probability for each language; a
document gets their mean.  The network is small and trained here, by
backpropagation through time, on pieces of labelled texts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riverbend.llm.texts import map_texts

UNDETERMINED = "und"
# States per direction; bytes that the network reads in one go; pieces it reads side by side.
STATES, SPAN, SIDE_BY_SIDE = 8, 128, 2048
# Labelled texts per language that training uses at most, and characters of each.
SAMPLE_TEXTS, SAMPLE_CHARS = 600, 400
TRAINING_STEPS, TRAINING_BATCH, TRAINING_SPAN = 300, 256, 48


@dataclass
class Network:
    """Weights by direction (0 forwards, 1 backwards); gates are update, reset and candidate."""

    languages: list[str]
    inputs: list[np.ndarray]  # (256, 3 * states): what each byte adds to the gates
    states: list[np.ndarray]  # (states, 3 * states)
    output: list[np.ndarray]  # (states, languages)
    bias: np.ndarray

    def weights(self) -> list[np.ndarray]:
        return [*self.inputs, *self.states, *self.output, self.bias]


def start_network(languages: Sequence[str], seed: int = 3) -> Network:
    random = np.random.default_rng(seed)
    draw = lambda *shape, scale: (random.standard_normal(shape) * scale).astype("float32")
    return Network(
        list(languages),
        [draw(256, 3 * STATES, scale=0.3) for _ in range(2)],
        [draw(STATES, 3 * STATES, scale=STATES**-0.5) for _ in range(2)],
        [draw(STATES, len(languages), scale=STATES**-0.5) for _ in range(2)],
        np.zeros(len(languages), "float32"),
    )


def gates(h: np.ndarray, given: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, ...]:
    """Both gates as one array, the candidate's own recurrent part, and the candidate."""
    recurrent = h @ weights
    both = given[:, : 2 * STATES] + recurrent[:, : 2 * STATES]
    both *= 0.5
    np.tanh(both, out=both)
    both += 1
    both *= 0.5
    own = recurrent[:, 2 * STATES :]
    candidate = both[:, STATES:] * own
    candidate += given[:, 2 * STATES :]
    np.tanh(candidate, out=candidate)
    return both, own, candidate


def softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(-1, keepdims=True))
    return scores / scores.sum(-1, keepdims=True)


def training_step(net: Network, data: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean cross entropy of all positions; ``data`` is (positions, texts)."""
    span, rows = data.shape
    orders = [range(span), range(span - 1, -1, -1)]
    kept: list[dict[int, tuple]] = [{}, {}]
    scores = np.tile(net.bias, (span, rows, 1))
    for way, order in enumerate(orders):
        h = np.zeros((rows, STATES), "float32")
        for t in order:
            both, own, candidate = gates(h, net.inputs[way][data[t]], net.states[way])
            new = candidate + both[:, :STATES] * (h - candidate)
            kept[way][t] = (h, both, own, candidate, new)
            h = new
            scores[t] += h @ net.output[way]
    wrong = softmax(scores)
    wrong[:, np.arange(rows), labels] -= 1
    wrong /= span * rows
    found = [np.zeros_like(w) for w in net.weights()]
    found[6] = wrong.sum((0, 1))
    for way, order in enumerate(orders):
        back = np.zeros((rows, STATES), "float32")
        for t in reversed(order):
            before, both, own, candidate, new = kept[way][t]
            update, reset = both[:, :STATES], both[:, STATES:]
            found[4 + way] += new.T @ wrong[t]
            back = back + wrong[t] @ net.output[way].T
            to_candidate = back * (1 - update) * (1 - candidate**2)
            to_update = back * (before - candidate) * update * (1 - update)
            to_reset = to_candidate * own * reset * (1 - reset)
            recurrent = np.concatenate([to_update, to_reset, to_candidate * reset], 1)
            found[2 + way] += before.T @ recurrent
            np.add.at(found[way], data[t], np.concatenate([to_update, to_reset, to_candidate], 1))
            back = back * update + recurrent @ net.states[way].T
    return found


def train(texts: Sequence[str], labels: Sequence[str], steps: int = TRAINING_STEPS, seed: int = 3) -> Network:
    """Fit a network to labelled texts with Adam; each step takes pieces from as many texts of each language."""
    languages = sorted(set(labels))
    net = start_network(languages, seed)
    random = np.random.default_rng(seed)
    data = [np.frombuffer(t.lower().encode(), "uint8") for t in texts]
    by_language = [[d for d, own in zip(data, labels) if own == language and len(d)] for language in languages]
    by_language = [own or [np.full(1, 32, "uint8")] for own in by_language]
    weights = net.weights()
    mean, square = ([np.zeros_like(w) for w in weights] for _ in range(2))
    for step in range(1, steps + 1):
        wanted = np.arange(TRAINING_BATCH) % len(languages)
        batch = np.full((TRAINING_BATCH, TRAINING_SPAN), 32, "uint8")
        for row, language in enumerate(wanted):
            own = by_language[language]
            text = own[random.integers(len(own))]
            start = random.integers(max(1, len(text) - TRAINING_SPAN + 1))
            piece = text[start : start + TRAINING_SPAN]
            batch[row, : len(piece)] = piece
        rate = 0.03 * (1 - step / (steps + 1))
        for w, g, m, s in zip(weights, training_step(net, batch.T, wanted), mean, square):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    return net


def position_sums(net: Network, data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum over the positions of each piece of the language probabilities; ``data`` is (positions, pieces)."""
    span, rows = data.shape
    scores = np.empty((span, rows, len(net.languages)), "float32")
    for way, order in enumerate([range(span), range(span - 1, -1, -1)]):
        h = np.zeros((rows, STATES), "float32")
        inputs, states, output = net.inputs[way], net.states[way], net.output[way]
        for t in order:
            both, _, candidate = gates(h, inputs.take(data[t], 0), states)
            h -= candidate
            h *= both[:, :STATES]
            h += candidate
            if way:
                h[sizes <= t] = 0  # reading backwards starts at the end of the piece
                scores[t] += h @ output
            else:
                np.dot(h, output, out=scores[t])
    found = softmax(scores + net.bias)
    found[np.arange(span)[:, None] >= sizes] = 0
    return found.sum(0)


def probabilities(net: Network, texts: Sequence[str]) -> np.ndarray:
    """Mean language probabilities over all bytes of each text, read in spans of ``SPAN`` bytes."""
    encoded = [t.lower().encode() for t in texts]
    counts = np.array([max(1, -(-len(e) // SPAN)) for e in encoded])
    owner = np.repeat(np.arange(len(texts)), counts)
    data = np.frombuffer(b"".join(e.ljust(n * SPAN) for e, n in zip(encoded, counts.tolist())), "uint8").reshape(-1, SPAN)
    lengths = np.array([len(e) for e in encoded])
    first = np.cumsum(counts) - counts
    sizes = np.clip(lengths[owner] - (np.arange(len(owner)) - first[owner]) * SPAN, 0, SPAN)
    total = np.zeros((len(texts), len(net.languages)))
    for start in range(0, len(owner), SIDE_BY_SIDE):
        part = slice(start, start + SIDE_BY_SIDE)
        np.add.at(total, owner[part], position_sums(net, np.ascontiguousarray(data[part].T), sizes[part]))
    return total / np.maximum(lengths, 1)[:, None]


def train_on(df: DataFrame, may_learn: Column, text: str = "text", key: str = "doc_id", language: str = "lang") -> Network | None:
    """Train on a sample of the rows where ``may_learn`` holds; None without labelled texts.

    Takes for each language the ``SAMPLE_TEXTS`` rows with the smallest hash of
    their key, and a piece of up to ``SAMPLE_CHARS`` characters from each.
    """
    labelled = df.where(may_learn).where(F.col(f"`{language}`").isNotNull() & F.col(f"`{key}`").isNotNull())
    order = Window.partitionBy("language").orderBy(F.xxhash64("key"), "key")
    chosen = (
        labelled.select(F.col(f"`{key}`").alias("key"), F.col(f"`{language}`").alias("language"))
        .withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= SAMPLE_TEXTS)
        .select("key")
        .distinct()
    )
    content = F.col(f"`{text}`")
    start = 1 + F.pmod(F.xxhash64(F.col(f"`{key}`")), F.greatest(F.length(content) - SAMPLE_CHARS, F.lit(1)))
    pieces = labelled.select(
        F.col(f"`{key}`").alias("key"),
        F.col(f"`{language}`").alias("language"),
        F.substring(content, start.cast("int"), F.lit(SAMPLE_CHARS)).alias("piece"),
    )
    rows = pieces.join(F.broadcast(chosen), "key").where("piece is not null").orderBy("key", "language", "piece").collect()
    return train([r.piece for r in rows], [r.language for r in rows]) if rows else None


def identify(df: DataFrame, net: Network | None, text: str = "text", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """``keep`` columns, ``lang_pred`` and ``score``, the mean probability of that language over the text.

    ``und`` with score 0 for NULL texts, texts without a letter, and without a
    network.  Equal probabilities give the language that sorts first.
    """

    def make():
        def run(texts: list) -> tuple:
            languages, scores = [UNDETERMINED] * len(texts), [0.0] * len(texts)
            known = [i for i, t in enumerate(texts) if net and t and any(map(str.isalpha, t))]
            if known:
                found = probabilities(net, [texts[i] for i in known])
                for i, best, score in zip(known, found.argmax(1), found.max(1)):
                    languages[i], scores[i] = net.languages[best], min(1.0, float(score))
            return languages, scores

        return run

    return map_texts(df, text, keep, "lang_pred string, score double", make)


def documents_in_known_languages(df: DataFrame, net: Network | None, least: float = 0.5, text: str = "text") -> DataFrame:
    """The rows of ``df`` whose language is found with a score of ``least`` or more, with its columns.

    Without a network no language can be told, so every text with a letter stays.
    """
    if net is None:
        return df.where(F.col(f"`{text}`").rlike(r"\p{L}"))
    found = identify(df.select(F.struct("*").alias("document"), F.col(f"`{text}`").alias("text")), net, "text", ["document"])
    return found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= least)).select("document.*")
