"""Web archives, Merkle proofs and ranked search against plain versions of the same rules."""

from __future__ import annotations

import glob
import gzip
import math
import random
import re
from base64 import b32encode
from collections import Counter
from hashlib import sha1, sha256

import pytest
from pyspark.sql import functions as F

from riverbend.llm import lexical_search, merkle, web_archives

# Pages made up for the tests: repeated, empty and missing payloads, and one that quotes an archive.
PAGES = [
    (1, "http://a/ b\n", "same"), (2, None, None), (3, "http://c", ""), (None, "http://n", "same"), (9, "http://é", "same"),
    (9, "http://again", "same"), (4, "http://d", "WARC/1.1\r\nWARC-Type: response\r\n\r\n" * 50), (5, "http://e", "ü" * 100_000),
    (None, "http://alone", "no key"), (-7, "http://f", "x\r\n\r\ny"),
]


@pytest.fixture()
def archive(spark, scratch):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").withColumn("largest", F.lit(1))
    web_archives.write_archives(pages.coalesce(1), f"{scratch}/archives", date="2026-01-31T00:00:00Z")
    return f"{scratch}/archives"


def test_pages_return_from_archives(spark, archive):
    expected = []
    for key, _, html in PAGES:
        data = (html or "").encode()
        largest = max((k for k, _, h in PAGES if (h or "") == (html or "") and k is not None), default=None)
        other = None if largest == key else largest
        digest = b32encode(sha1(data).digest()).decode()
        expected.append((key, len(data), digest, "response" if other is None else "revisit", other))
    records = web_archives.read_archives(spark, archive)
    assert sorted(map(tuple, web_archives.page_records(records).collect()), key=str) == sorted(expected, key=str)
    payloads = {r.url: bytes(r.payload) for r in records.where("record_type = 'response'").collect()}
    assert payloads["http://e"].decode() == "ü" * 100_000 and payloads["http://f"] == b"x\r\n\r\ny"
    assert records.where("problem is not null").count() == 0


def test_a_table_without_pages_gives_no_records(spark, scratch):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    web_archives.write_archives(none, f"{scratch}/none")
    assert web_archives.read_archives(spark, f"{scratch}/none").count() == 0


@pytest.mark.parametrize("packed", [True, False], ids=["members", "plain"])
def test_damage_costs_only_the_records_it_hits(spark, archive, packed):
    data = b"".join(open(name, "rb").read() for name in sorted(glob.glob(f"{archive}/part-*")))
    data = data if packed else gzip.decompress(data)
    whole = list(web_archives.salvage(data))
    assert len(whole) == len(PAGES) + 1 and all(row[2] != web_archives.GAP for row in whole)
    draw = random.Random(1)
    for _ in range(60):
        kind, at = draw.choice(["flip", "cut", "insert"]), draw.randrange(len(data))
        bad = bytearray(data)
        if kind == "flip":
            bad[at] ^= 1 << draw.randrange(8)
        elif kind == "cut":
            del bad[at : at + draw.randint(1, 300)]
        else:
            bad[at:at] = draw.randbytes(draw.randint(1, 300))
        found = list(web_archives.salvage(bytes(bad)))
        kept = Counter(row[2:9] for row in found if row[2] != web_archives.GAP)
        lost = Counter(row[2:9] for row in whole) - kept
        assert sum(lost.values()) <= (4 if kind == "cut" else 1)
        places = [(row[0], row[0] + row[1]) for row in found]
        assert all(end <= start for (_, end), (start, _) in zip(places, places[1:]))
        if packed and kind != "cut":  # every byte but the empty last member belongs to a record or a gap
            assert len(bad) - sum(end - start for start, end in places) <= len(web_archives.LAST_MEMBER)


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def plain_tree(leaves: list[str], fanout: int) -> tuple[str, list[list[tuple[str, str]]]]:
    levels = [leaves]
    while len(levels[-1]) > 1:
        nodes = levels[-1]
        levels.append([digest("".join(nodes[i : i + fanout])) for i in range(0, len(nodes), fanout)])
    proofs = []
    for i in range(len(leaves)):
        proof = []
        for nodes in levels[:-1]:
            first = i - i % fanout
            proof.append(("".join(nodes[first:i]), "".join(nodes[i + 1 : first + fanout])))
            i //= fanout
        proofs.append(proof)
    return levels[-1][0], proofs


@pytest.mark.parametrize("fanout,block", [(3, 3), (3, 9), (2, 4), (4, 1024)])
def test_proofs_equal_a_plain_tree(spark, monkeypatch, fanout, block):
    monkeypatch.setattr(merkle, "BLOCK_LEAVES", block)
    draw = random.Random(fanout)
    rows = [(draw.choice([None, *range(500)]), draw.choice([None, "", "é", "b", "b", "b", "B"]), f"text {i // 2}") for i in range(150)]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("leaf", F.lit("clash"))
    text = lambda value: "-" if value is None else f"{len(str(value).encode())}:{value}"
    groups: dict = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, digest("".join(map(text, row)))))
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = {name: plain_tree([leaf for *_, leaf in sorted(groups[name])], fanout) for name in names}
    root, tops = plain_tree([trees[name][0] for name in names], fanout)
    expected = Counter()
    for name, top in zip(names, tops):
        for (known, key, leaf), proof in zip(sorted(groups[name]), trees[name][1]):
            expected[(key if known else None, leaf, trees[name][0], root, tuple(proof + top))] += 1
    found = merkle.merkle_proofs(df, merkle.row_digest(F.col("doc_id"), F.col("source"), F.col("text")), fanout=fanout)
    checked = found.withColumn("folded", merkle.fold(F.col("leaf"), F.col("proof"))).collect()
    assert Counter((r.doc_id, r.leaf, r.subroot, r.root, tuple(map(tuple, r.proof))) for r in checked) == expected
    assert all(r.folded == root for r in checked)


def test_proofs_of_one_row_and_of_none(spark):
    df = spark.createDataFrame([(1, None)], "doc_id long, source string")
    (row,) = merkle.merkle_proofs(df, F.sha2(F.lit("x"), 256)).collect()
    assert row.leaf == row.subroot == row.root and row.proof == []
    assert merkle.merkle_proofs(df.limit(0), F.sha2(F.lit("x"), 256)).count() == 0


def plain_ranking(documents: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    pattern, lower = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"), {c: c + 32 for c in range(65, 91)}
    terms = lambda text: pattern.findall((text or "").translate(lower))
    counted = [(key, Counter(terms(text))) for key, text in documents if terms(text)]
    total = sum(sum(c.values()) for _, c in counted)
    held = Counter(term for _, c in counted for term in c)
    found = []
    for item, text in queries:
        scores = []
        for key, counts in counted:
            length = 25 + 75 * sum(counts.values()) * len(counted) // total
            score = 0
            for term in terms(text):
                if counts[term]:
                    weight = math.floor(1000 * math.log((2 * len(counted) + 2) / (2 * held[term] + 1)))
                    score += weight * (10**9 * counts[term] // (1000 * counts[term] + 8 * length))
            if score > 0:
                scores.append((-score, key is None, key or 0))
        found += [(item, i + 1, None if missing else key, -score) for i, (score, missing, key) in enumerate(sorted(scores)[:k])]
    return found


@pytest.mark.parametrize("leaf,block_words", [(1, 3), (8, 20_000)])
def test_search_equals_scoring_every_document(spark, monkeypatch, leaf, block_words):
    monkeypatch.setattr(lexical_search, "LEAF_DOCUMENTS", leaf)
    monkeypatch.setattr(lexical_search, "BLOCK_WORDS", block_words)
    draw = random.Random(leaf)
    parts = ["a", "A", "b", "É", "é", "x1", "rare", "longer", "日本", "the", "The-end", "½"]
    text = lambda most: draw.choice([None, ""]) if draw.random() < 0.05 else " ".join(draw.choices(parts, range(1, 13), k=draw.randint(1, most)))
    documents = [(draw.choice([None, *range(300)]), text(30)) for _ in range(400)] + [(7, "rare rare"), (8, "rare rare")]
    queries = [(i // 2, text(12)) for i in range(20)]
    found = lexical_search.ranked_search(
        spark.createDataFrame(documents, "doc_id long, text string").withColumn("score", F.lit(0)).repartition(3),
        spark.createDataFrame(queries, "item_id long, text string"),
        k=7,
    )
    assert Counter(map(tuple, found.collect())) == Counter(plain_ranking(documents, queries, 7))


def test_search_without_documents_or_queries(spark):
    documents = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "a"), (2, None)], "item_id long, text string")
    assert lexical_search.ranked_search(documents.limit(0), queries).count() == 0
    assert lexical_search.ranked_search(documents, queries.limit(0)).count() == 0
