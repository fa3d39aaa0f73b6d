"""Encoding, token counts, token files and packing against the tokenizer libraries and brute force."""

from __future__ import annotations

import itertools
import os
import random

import numpy as np
import pytest

from riverbend.llm import bpe, packing, token_counts, token_files

# Texts made up for the tests: accents, contractions, special strings, control characters and long runs.
TEXTS = [
    None, "", " \n\t", "Hello, World! don't", "ÀÉ straße ΑΣ İ ǅ", "a<|endoftext|>b <|startoftext|>", "x\x1cy \x1d", "日本語 😀 12³",
    "the the the", "q" * 3000, "word " * 2000,
]


@pytest.fixture(scope="module")
def folder():
    found = os.environ.get("TOKENIZER_DIR")
    if not found:
        pytest.skip("TOKENIZER_DIR is not set")
    return found


@pytest.fixture(scope="module")
def vocabulary(folder):
    return os.path.join(folder, "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library(vocabulary):
    from tokenizers import Tokenizer

    found = Tokenizer.from_file(vocabulary)
    found.no_padding()
    found.no_truncation()
    return found


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i * 7 - 20, text, "clash") for i, text in enumerate(TEXTS)] + [(8, "again", "clash"), (None, "no key", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")


def test_ids_and_decoded_text_equal_the_library(documents, vocabulary, library):
    rows = bpe.encode_texts(documents, vocabulary, keep=["text", "n_tokens"]).collect()
    assert len(rows) == documents.count()
    for row in rows:
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids and row.n_tokens == len(ids)
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_both_encoders_agree_on_random_strings(vocabulary):
    draw = random.Random(1)
    for _ in range(3000):
        text = "".join(draw.choice(["a", "the", "É", "'s", " ", "\x07", "1", "¼", "ing", "!", "…"]) for _ in range(draw.randint(0, 20)))
        assert bpe.encoder(vocabulary).encode(text) == bpe.library_encoder(vocabulary).encode(text)


def test_forgotten_strings_are_encoded_again(vocabulary, monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED", 6)
    coder = bpe.Encoder(bpe.Vocabulary(vocabulary))
    texts = [f"word{i} Other{i % 3}" for i in range(40)]
    assert [coder.encode(t) for t in texts] == [bpe.encoder(vocabulary).encode(t) for t in texts]


def test_chunked_counts_equal_whole_counts(folder):
    path = os.path.join(folder, "piece_bpe_32k.model")
    model, joined = token_counts.processor(path), token_counts.joined_pairs(path)
    draw = random.Random(2)
    for _ in range(3000):
        text = "".join(draw.choice(["a", "b", " ", "  ", "\n", "▁", "é", "the", "😀", "　", "日本", "語"]) for _ in range(draw.randint(0, 120)))
        count = token_counts.count_chunked(text, lambda part: token_counts.token_starts(model, part), joined, draw.randint(1, 30), draw.randint(1, 8))
        assert count == len(model.encode(text)), text


@pytest.mark.parametrize("text", ["日本語の文章を続けて書く。" * 4000, "word\n" * 12_000], ids=["no spaces", "line breaks"])
def test_texts_without_spaces_are_spliced(folder, text):
    path = os.path.join(folder, "piece_bpe_32k.model")
    model, encoded = token_counts.processor(path), []

    def offsets(part):
        encoded.append(len(part))
        return token_counts.token_starts(model, part)

    assert token_counts.count_chunked(text, offsets, token_counts.joined_pairs(path), 4000, 64) == len(model.encode(text))
    assert max(encoded) < 4200 and sum(encoded) < 1.1 * len(text)


def test_token_counts_of_odd_texts(documents, folder):
    path = os.path.join(folder, "piece_bpe_32k.model")
    model = token_counts.processor(path)
    for row in token_counts.token_counts(documents, path, 1000, keep=["text"], chunk=500).collect():
        text = row.text or ""
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), len(model.encode(text)))
        assert row.over_limit == (row.n_tokens > 1000)


def test_packed_numbers_return():
    draw = np.random.default_rng(3)
    for size in [0, 1, 3, 4, 5, 1000]:
        numbers = (draw.integers(0, 2**32, size, "uint64") >> draw.integers(0, 32, size, "uint64")).astype("uint32")
        control, data = token_files.pack_numbers(numbers)
        assert token_files.unpack_numbers(control, data, size).tolist() == numbers.tolist()
        assert len(control) == -(-size // 4)


def test_token_files_hold_all_ids_in_order(spark, documents, vocabulary, library, scratch):
    token_files.write_token_files(documents, f"{scratch}/files", vocabulary, 1, rows=3, block_tokens=50)
    found = token_files.read_ids(spark, f"{scratch}/files").orderBy("start").collect()
    keys = [r.doc_id for r in found]
    assert keys == sorted(keys, key=lambda k: (k is not None, k)) and len(found) == documents.count()
    assert [r.start for r in found] == [0, *itertools.accumulate(r.n_tokens for r in found)][:-1]
    expected = sorted((r.doc_id or 0, library.encode(r.text or "", add_special_tokens=False).ids + [1]) for r in documents.collect())
    assert sorted((r.doc_id or 0, r.ids) for r in found) == expected


def test_empty_tables(spark, documents, vocabulary, scratch):
    none = documents.limit(0)
    assert bpe.encode_texts(none, vocabulary).count() == 0
    token_files.write_token_files(none, f"{scratch}/none", vocabulary, 1)
    assert token_files.read_checksums(spark, f"{scratch}/none").count() == 0
    assert packing.pack_texts(none, vocabulary).count() == 0


def padding(counts, boundaries):
    return sum(n * (min(b for b in boundaries if b >= length) - length) for length, n in counts.items())


def test_boundaries_have_the_least_padding():
    draw = random.Random(4)
    for _ in range(60):
        counts = {n: draw.randint(1, 9) for n in draw.sample(range(1, 40), draw.randint(1, 8))}
        buckets = draw.randint(1, 5)
        found = packing.best_boundaries(counts, buckets)
        rest, last = sorted(counts)[:-1], max(counts)
        choices = [(*c, last) for k in range(buckets) for c in itertools.combinations(rest, k)]
        assert len(found) <= buckets and found == sorted(found)
        assert padding(counts, found) == min(padding(counts, c) for c in choices)


def test_packing_keeps_every_token_within_the_budget(spark):
    draw = random.Random(5)
    lengths = [(i, draw.choice([0, 3, 50, 99, 100, 101, 350])) for i in range(600)] + [(1, 3), (None, 7)]
    rows = packing.pack(spark.createDataFrame(lengths, "doc_id long, n_tokens long"), longest=100, buckets=3, budget=500, shard_rows=40).collect()
    assert sum(r.piece_tokens for r in rows) == sum(n for _, n in lengths)
    assert all(r.piece_tokens <= 100 and (r.batch is None) == (r.piece_tokens == 0) for r in rows)
    batches: dict = {}
    for r in rows:
        if r.batch is not None:
            batches.setdefault((r.padded_tokens, r.batch), []).append(r.slot)
    assert all(sorted(slots) == list(range(len(slots))) and size * len(slots) <= 500 for (size, _), slots in batches.items())
    for size in {size for size, _ in batches}:
        assert sum(len(slots) < 500 // size for (own, _), slots in batches.items() if own == size) <= 1
