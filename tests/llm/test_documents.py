"""Near-duplicates, fingerprints, quality, language, personal data, web pages and the pipeline."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from riverbend.llm import components, fingerprints, html_text, language, near_duplicates, personal_data, quality
from riverbend.llm.html_tree import read_page


def invented(draw: random.Random, count: int) -> list[str]:
    return ["".join(draw.choice("aeiostrn") for _ in range(draw.randint(3, 8))) for _ in range(count)]


def word_sets(texts: dict, words: int) -> dict:
    found = {}
    for key, text in texts.items():
        own = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        width = min(words, len(own))
        found[key] = {tuple(own[i : i + width]) for i in range(len(own) - width + 1)} if own else set()
    return found


def brute_components(sets: dict) -> dict:
    label = {key: key for key in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= 80 * len(sets[a] | sets[b]) and label[a] > label[b]:
                    label[a], changed = label[b], True
    return label


def test_near_duplicates_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 7)
    draw = random.Random(6)
    texts = {900: None, 901: "", 902: " \n", 903: "One", 904: "one", 905: "two  Words", 906: "TWO\twords"}
    for group in range(6):
        base = invented(draw, 80)
        for copy in range(12):
            own = list(base)
            for _ in range(draw.choice([0, 1, 3, 5, 8])):
                own[draw.randrange(len(own))] = "changed" + str(draw.random())
            texts[group * 20 + copy] = " ".join(own)
    df = spark.createDataFrame([(k, t, "x") for k, t in texts.items()], "doc_id long, text string, kept string")
    sets = word_sets(texts, 2)
    expected = brute_components(sets)
    rows = near_duplicates.near_duplicates(df, words=2).collect()
    assert {r.doc_id: r.component_id for r in rows} == expected
    assert all(r.n_shingles == len(sets[r.doc_id]) and r.kept == (r.doc_id == r.component_id) for r in rows)


def test_one_row_of_each_group_stays(spark):
    text = " ".join(invented(random.Random(7), 60))
    rows = [(3, text), (5, text + " more"), (3, text), (7, None), (None, "no key here")]
    kept = near_duplicates.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in kept) == [(0, "no key here"), (3, text), (7, "")]


def test_components_of_chains_hubs_and_nothing(spark):
    edges = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    found = {r.node: r.component for r in components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 31)}, **{i: 100 for i in range(101, 160)}}
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_common_extension_by_spans():
    draw = random.Random(8)
    for _ in range(300):
        a, b = ("".join(draw.choice("ab😀") for _ in range(draw.randint(1, 12))) for _ in range(2))
        i, j = draw.randrange(len(a)), draw.randrange(len(b))
        expected = 0
        while i + expected < len(a) and j + expected < len(b) and a[i + expected] == b[j + expected]:
            expected += 1
        assert fingerprints.common_extension(fingerprints.PrefixHashes(a), i, fingerprints.PrefixHashes(b), j) == expected


def test_edits_follow_the_order_of_keys(spark):
    draw = random.Random(9)
    texts = {i * 3 - 30: " ".join(invented(draw, draw.choice([0, 1, 40, 300]))) for i in range(40)} | {500: None}
    df = spark.createDataFrame([(k, t, 1) for k, t in texts.items()], "doc_id long, text string, near_next int")
    rows = {r.doc_id: r for r in fingerprints.compare_with_edits(df, rows=6).collect()}
    keys = sorted(texts)
    for key, after in zip(keys, [*keys[1:], keys[0]]):
        text, following = texts[key] or "", texts[after] or ""
        cut = len(text) // 4
        edited = text[: len(text) - cut] + following[:cut]
        assert rows[key].edited_sha256 == sha256(edited.encode()).hexdigest() and rows[key].n_chars == len(text)
        assert rows[key].fingerprint == fingerprints.fingerprint(text)
        if len(text) > 100 and len(following) > len(text):
            assert 0.65 <= rows[key].near_edited <= 1 and rows[key].near_next < 0.1
    assert fingerprints.compare_with_edits(df.limit(0)).count() == 0


def test_pieces_agree_inside_changed_ends():
    draw = random.Random(18)
    for size in (1400, 5000, 40_000):
        text = "".join(draw.choice("abcdefgh ") for _ in range(size))
        near = fingerprints.likeness(fingerprints.fingerprint(text), fingerprints.fingerprint(f"X{text[1:-1]}Y"))
        other = "".join(draw.choice("abcdefgh ") for _ in range(size))
        assert near > 0.85 and fingerprints.likeness(fingerprints.fingerprint(text), fingerprints.fingerprint(other)) < 0.05


def brute_statistics(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_text_statistics_equal_brute_force(spark):
    draw = random.Random(10)
    parts = ["a", "b c", "\n", " ", "é$", "#", "\x0b", "x y z\n", "same line here\n", " "]
    texts = [None, "", "  ", "\n\n", *("".join(draw.choice(parts) + draw.choice(["", " "]) for _ in range(draw.randint(0, 60))) for _ in range(150))]
    df = spark.createDataFrame(list(enumerate(texts)), "n_words long, text string").withColumnRenamed("n_words", "id")
    for r in quality.text_statistics(df, "text", ["id"]).collect():
        assert tuple(r)[1:] == brute_statistics(texts[r.id])


def test_quality_rules_reject_outliers_and_keep_their_peers(spark):
    draw = random.Random(11)
    good = [(i, " ".join(invented(draw, draw.randint(60, 400))), draw.choice(["a", "b"])) for i in range(300)]
    # Invented junk: symbols behind each word.
    junk = [(1000 + i, " ".join(w + "$$$" for w in invented(draw, 100)), "a") for i in range(15)]
    rows = [(k, t, "en", s) for k, t, s in good + junk] + [(2000, None, None, None), (2001, "too short", "en", "a")]
    verdicts = {r.doc_id: r.kept for r in quality.quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert sum(verdicts[k] for k, *_ in good) >= 298
    assert not any(verdicts[k] for k in [*(k for k, *_ in junk), 2000, 2001])


def test_long_texts_are_as_good_as_their_peers(spark):
    draw = random.Random(15)
    sizes = [*(draw.randint(60, 400) for _ in range(120)), 50_000, 500_000]
    rows = [(i, " ".join(invented(draw, n)), "en", "a") for i, n in enumerate(sizes)]
    verdicts = quality.quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert verdicts.where("n_words >= 50000 and kept").count() == 2


@pytest.mark.parametrize("edits", [0, 1])
def test_copies_of_one_text_do_not_make_the_others_outliers(spark, edits):
    draw = random.Random(16)
    # Invented texts with words of different mean lengths; the copied one has the shortest.
    texts = [" ".join(w * draw.choice([1, 1 + i % 2]) for w in invented(draw, 200)) for i in range(200)]
    copied = " ".join(w[:4] for w in invented(draw, 200)).split()
    copies = []
    for _ in range(1000):
        copy = copied.copy()
        for _ in range(edits):
            copy[draw.randrange(200)] = invented(draw, 1)[0]
        copies.append(" ".join(copy))
    rows = [(i, t, "en", "a") for i, t in enumerate(texts + copies)]
    verdicts = quality.quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert verdicts.where("doc_id < 200 and kept").count() == 200


def test_limits_change_little_with_one_more_text(spark):
    draw = random.Random(17)
    columns = "lang string, source string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, least_window long, greatest_window long"
    distances = []
    sizes = {"a": 300, "b": 50}
    rows = [("en", s, 100, draw.randint(450, 550) + 200 * (s == "b"), 0, 0, 0, draw.getrandbits(60), draw.getrandbits(60)) for s in sizes for _ in range(sizes[s])]
    probe = spark.createDataFrame([("en", "b", 100, 700, 20, 0, 0, 0, 0)], columns)
    for some in (rows[:-1], rows):
        statistics = quality.materialize(spark.createDataFrame(some, columns), "test-statistics")
        distances.append(quality.judge(probe, quality.peer_limits(statistics)).first().distance)
    assert distances[0] == pytest.approx(distances[1], rel=0.1)


def test_languages_of_held_out_documents(spark, sf_dir):
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    network = language.train_on(documents, ~held_out)
    rows = language.identify(documents.where(held_out), network, keep=["lang"]).collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows) and all(0 <= r.score <= 1 for r in rows)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 %"), (4, "the " * 3000), (5, "½ 12 ²Ⅷ")], "doc_id long, text string")
    assert [r.lang_pred for r in language.identify(odd, network).orderBy("doc_id").collect()] == ["und", "und", "und", "en", "und"]
    assert language.train_on(documents.limit(0), ~held_out) is None
    assert {r.lang_pred for r in language.identify(odd, None).collect()} == {"und"}


def brute_spans(text: str) -> list[tuple]:
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(part) <= 255 for part in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(d) for d in re.sub("[ -]", "", m[0])][::-1]
        if 16 <= len(digits) <= 19 and sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0:
            found.append(("card", *m.span()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 8 <= len(re.findall("[0-9]", m[0])) <= 15:
            found.append(("phone", *m.span()))
    return found


def test_strict_spans_equal_the_plain_patterns():
    draw = random.Random(12)
    # Made up for the test; the card number is the usual example number.
    parts = ["a", "b@", "@", ".", "1", "+", "12", "4", "0", " ", "-", "(", "é", "255", "256", "c.d", "%", "4111 1111 1111 1111"]
    for _ in range(20_000):
        text = "".join(draw.choice(parts) for _ in range(draw.randint(0, 25)))
        assert personal_data.strict_spans(text) == brute_spans(text)
    assert personal_data.strict_spans("1" * 200_000 + "a" * 200_000 + "@") == []


def test_taken_spans_equal_a_search_of_all():
    draw = random.Random(19)
    for _ in range(500):
        spans = [("x", start, start + draw.randint(1, 6)) for start in (draw.randrange(40) for _ in range(12))]
        taken, accepted = personal_data.Taken(spans[:3]), spans[:3]
        for span in spans[3:]:
            free = all(span[2] <= start or end <= span[1] for _, start, end in accepted)
            assert taken.add(*span[1:]) == free
            accepted += [span] * free


def test_personal_data_is_found_and_taken_out(spark):
    # Invented personal data and an invented secret.
    text = 'Mail jo@mail.example.com or +1 (555) 010-0199. token = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b" ends on 2024-01-02.'
    df = spark.createDataFrame([(1, text, 5), (2, None, 5), (3, "plain words", 5)], "doc_id long, text string, n_chars long")
    spans = {r.doc_id: r.spans for r in personal_data.find_personal_data(df).collect()}
    assert [s.split(":")[0] for s in spans[1].split(",")] == ["email", "phone", "secret"] and spans[2] == spans[3] == ""
    clean = {r.doc_id: r for r in personal_data.redacted_documents(df).collect()}
    assert clean[1].text == 'Mail <email> or <phone>. token = "<secret>" ends on 2024-01-02.' and clean[1].n_chars == len(clean[1].text)
    assert clean[2].text is None and clean[3].text == "plain words"


def test_articles_of_unseen_layouts(spark):
    draw = random.Random(13)
    pages = [html_text.training_page(draw) for _ in range(150)]
    expected = []
    for page in pages:
        read = read_page(page)
        expected.append(html_text.article_text(read, [html_text.MAIN in a for a in read.attributes]))
    df = spark.createDataFrame([(i, "u", p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in html_text.extract_text(df).collect()}
    assert sum(found[i] == text for i, text in enumerate(expected)) >= 145


@pytest.mark.parametrize("html", [None, "", "<", "<!-- open", '<a href="x', "<script>var a = '<p>x</p>'", "</p></p>", "<" * 5000, "<div>" * 3000])
def test_broken_pages_have_no_article(spark, html):
    assert html_text.article_text(read_page(html or ""), [False] * 4000) == ""


def test_references_breaks_and_open_elements():
    page = read_page("<article><h1>A &amp; B&nbsp;</h1><p>one<br>two<b>three</b><p>four<ul><li>x<li>y</ul></article>")
    assert html_text.article_text(page, [True] * len(page.tags)) == "A & B one twothree four x y"


def test_pipeline_keeps_columns_and_clean_documents(spark, small_dir):
    import corpus_pipeline

    docs = documents = spark.read.parquet(f"{small_dir}/documents.parquet").withColumn("kept", F.lit("clash")).withColumn("id", F.col("doc_id") + 1)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_dir)
        assert docs.columns == documents.columns
        docs = docs.checkpoint()
    assert 0.6 * documents.count() < docs.count() < documents.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, small_dir)
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_pipeline_on_an_empty_table(spark, small_dir):
    import corpus_pipeline

    docs = spark.read.parquet(f"{small_dir}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, small_dir).count() == 0, name


def test_pipeline_on_null_columns_and_repeated_rows(spark, small_dir):
    import corpus_pipeline

    text = " ".join(invented(random.Random(14), 80))
    rows = [(1, text, None, None, 5), (1, text, None, None, 5), (None, text + " x", "en", None, None), (2, None, None, "s", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, small_dir)
        assert found.columns == docs.columns and found.count() <= 4, name
    assert corpus_pipeline.STAGES[-1][1](spark, docs, small_dir).count() == 4
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.keep_known_languages(spark, unlabelled, small_dir).count() == 3
