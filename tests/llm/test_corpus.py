"""The corpus operators against brute force, on small tables made up for these tests.

The rows include null, empty and repeated texts, a repeated row, and a column whose name
an operator uses itself.
"""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from marginwatch.llm import exact_dedup, line_dedup, mixing, near_dedup, nearest, packing, page_text, personal_data, quality, repeated_text

WORD = r"[^\x20\x09-\x0D]+"
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string"


def prose(seed: int, n: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join("".join(chr(97 + c) for c in rng.integers(0, 12, rng.integers(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    base = prose(1, 120)
    words = base.split()
    near = " ".join(words[:60] + ["changed"] + words[61:])
    texts = [
        base, near, base.replace(" ", "\n", 3), None, "", "  ", "one", "One", "two words", base + " tail", prose(2, 40),
        prose(3, 30) + "\n" + prose(1, 120), "é" * 60 + base[:80], "x " * 300, prose(5, 3000),
    ]
    return [(i + 1, t, None, None if i % 5 == 4 else f"s{i % 3}", None, "clash") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies(docs, rows, none):
    groups: dict[str, list[int]] = {}
    for i, text, *_ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(i)
    want = {(i, g[0], len(g), i == g[0], hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    assert {tuple(r) for r in exact_dedup.copy_groups(docs).collect()} == want
    assert exact_dedup.drop_copies(docs.union(docs.limit(3))).count() == len(groups)
    assert exact_dedup.copy_groups(none).count() == 0


def test_near_copies(docs, rows, none):
    sets = {}
    for i, text, *_ in rows:
        words = re.findall(WORD, (text or "").lower())
        sets[i] = {tuple(words[k : k + 3]) for k in range(max(1, len(words) - 2))} if words else set()
    group = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if j < i and sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                a, b = group[i], group[j]
                group = {k: min(a, b) if g in (a, b) else g for k, g in group.items()}
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_dedup.near_copies(docs, 3, 0.85).collect()}
    assert got == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}
    assert near_dedup.drop_near_copies(docs, 3, 0.85).count() == sum(group[i] == i for i in sets)
    assert near_dedup.near_copies(none).count() == 0


def test_repeated_lines(docs, rows, none):
    earlier, want = [], set()
    for i, text, *_ in rows:
        for k, line in enumerate((text or "").split("\n")):
            own = set(re.findall(WORD, line))
            if own and any(5 * len(own & x) >= 4 * len(own | x) for x in earlier):
                want.add((i, k))
            earlier.append(own)
    got = line_dedup.line_report(docs)
    assert {(r["doc_id"], x["line"]) for r in got.collect() for x in r["removed"] or []} == want
    assert line_dedup.line_report(none).count() == 0


def test_line_classes(spark):
    # The third line is similar to the first two, which are not similar to each other.
    words = "alpha beta gamma delta epsilon zeta eta theta iota kappa".split()
    texts = [" ".join(words[:8]), " ".join(words[2:]) + "\nsomething else", " ".join(words), " ".join(reversed(words)), "alone here", "alone here"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {tuple(r["id"]): (tuple(r["class_id"]), r["n_links"], r["match"] and tuple(r["match"])) for r in line_dedup.line_classes(docs).collect()}
    assert got == {
        (0, 0): ((0, 0), 1, None), (1, 0): ((0, 0), 1, None), (2, 0): ((0, 0), 2, (0, 0)), (3, 0): ((0, 0), 2, (2, 0)),
        (4, 0): ((4, 0), 0, None), (5, 0): ((4, 0), 0, (4, 0)),
    }
    report = {r["doc_id"]: r for r in line_dedup.line_report(docs).collect()}
    assert [tuple(x) for x in report[1]["linked"]] == [(0, 0, 0, 1)] and report[1]["n_removed"] == 0


def test_links_in_a_family_of_lines(spark):
    # Made-up lines that differ from each other in one word or two, some of them repeated.
    words = prose(7, 14).split()
    texts = [" ".join([*words[: i % 14], f"changed{i % 50}", *words[i % 14 + 1 :]]) for i in range(60)] + [" ".join(words), " ".join(words[:12])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = [frozenset(t.split()) for t in texts]
    linked = {x: {y for y in sets if x != y and 5 * len(x & y) >= 4 * len(x | y)} for x in sets}
    got = {r["id"]["doc_id"]: r["n_links"] for r in line_dedup.line_classes(docs).collect()}
    assert got == {i: len(linked[x]) for i, x in enumerate(sets) if linked[x] or sets.count(x) > 1}

    # What is kept between the steps grows with the lines, not with their pairs, and no link is missed.
    share = Fraction("0.8")
    levels = spark.sparkContext.broadcast(line_dedup.rarity(docs))
    lines = line_dedup.filed_lines(docs, levels, share)
    met = line_dedup.candidates(lines, share)
    assert met.count() == met.distinct().count() <= lines.select("key", F.explode("words")).distinct().count()
    firsts = lines.groupBy("key").agg(F.min("id").alias("id")).join(met.groupBy("key").agg(F.collect_set("word").alias("met")), "key")
    links = line_dedup.counted_links(line_dedup.whole_sets(docs, firsts.select("id", "met"), levels), share)
    assert links.count() <= met.count() < sum(map(len, linked.values())) // 2
    assert links.agg(F.sum("n_links")).first()[0] == sum(map(len, linked.values()))


def test_lines_under_a_crowded_word(spark, monkeypatch):
    # Made-up lines that differ from each other in one word or two; split among tasks, they have the same links.
    words = prose(7, 14).split()
    docs = spark.createDataFrame([(i, " ".join([*words[: i % 14], f"changed{i % 50}", *words[i % 14 + 1 :]])) for i in range(60)], "doc_id long, text string")
    want = sorted(line_dedup.line_classes(docs).collect(), key=lambda r: r["id"])
    monkeypatch.setattr(line_dedup, "CROWD", 7)
    assert want and sorted(line_dedup.line_classes(docs).collect(), key=lambda r: r["id"]) == want


def test_repeated_passages(docs, rows, none):
    seen, want = set(), {}
    for i, text, *_ in rows:
        data = (text or "").encode()
        gone, strings = np.zeros(len(data), bool), [data[k : k + 50] for k in range(len(data) - 49)]
        for k, s in enumerate(strings):
            if s in seen:
                gone[k : k + 50] = True
        seen.update(strings)
        spans = int((np.diff(np.concatenate(([0], gone.astype(int)))) == 1).sum())
        want[i] = (len(data), int(gone.sum()), spans, hashlib.sha256(np.frombuffer(data, np.uint8)[~gone].tobytes()).hexdigest())
    got = {r["doc_id"]: tuple(r)[1:5] for r in repeated_text.remove_repeats(docs).collect()}
    assert got == want
    assert repeated_text.remove_repeats(none).count() == 0


def test_repeated_passages_with_frequent_anchor(spark, docs, rows, none, monkeypatch):
    # One phrase in many surroundings, some of which repeat.
    made = spark.createDataFrame([(i, prose(i % 30, 12) + " a phrase that many texts have " + prose(i % 20, 12)) for i in range(60)], "doc_id long, text string")
    want = sorted(repeated_text.remove_repeats(made).collect())
    monkeypatch.setattr(repeated_text, "FREQUENT", 1)
    assert sorted(repeated_text.remove_repeats(made).collect()) == want
    test_repeated_passages(docs, rows, none)


def test_passages_of_one_character(spark):
    # Long runs of one character, which have one anchor throughout.
    made = spark.createDataFrame([(1, "a" * 2_000_000), (2, "b" + "a" * 2_000_000), (3, "a" * 49)], "doc_id long, text string")
    got = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"]) for r in repeated_text.remove_repeats(made).drop("kept").collect()}
    assert got == {1: (2_000_000, 0, 0), 2: (2_000_001, 2_000_000, 1), 3: (49, 0, 0)}


def test_repeated_passages_in_one_or_many_blocks(docs, rows, none, monkeypatch):
    test_repeated_passages(docs.coalesce(1), rows, none)
    monkeypatch.setattr(repeated_text, "BLOCK", 1)
    monkeypatch.setattr(repeated_text, "CELL", 100)
    test_repeated_passages(docs, rows, none)


def test_packing(docs, rows, none):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, length = Tokenizer.from_file(path), 256
    extra = docs.union(docs.sparkSession.createDataFrame([(90, "Ünï-Code's <|endoftext|> İ. don't... A,b 12.5 ß", None, "s1", None, "")], SCHEMA))
    pieces = packing.pack(extra, path, end_token=2, length=length).collect()
    texts = {r["doc_id"]: r["text"] or "" for r in extra.collect()}
    for i, text in texts.items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids + [2]
        own = sorted((p for p in pieces if p["doc_id"] == i), key=lambda p: p["start"])
        assert [x for p in own for x in p["ids"]] == ids
        assert all(p["doc_tokens"] == len(ids) and p["ids_crc32"] == zlib.crc32(np.array(p["ids"], "<u4").tobytes()) for p in own)
    places = sorted((p["sequence_id"] * length + p["offset"], p["length"]) for p in pieces)
    assert [at for at, _ in places] == np.cumsum([0] + [n for _, n in places[:-1]]).tolist()
    assert all(p["offset"] + p["length"] <= length for p in pieces)
    assert packing.pack(none, path, end_token=2).count() == 0


def test_mixing(spark, docs, none):
    made = spark.range(600).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 500, "big").otherwise("small").alias("source"), F.lit("a b c d").alias("text"))
    got = {r["source"]: r["n"] for r in mixing.mixture(made, max_repeats=2.0).groupBy("source").agg(F.count("*").alias("n")).collect()}
    assert got["big"] == 500 and abs(got["small"] - 200) <= 2
    assert mixing.mix(docs).select("doc_id").distinct().count() == docs.count()
    assert mixing.mixture(none).count() == 0


def test_mixing_keeps_rows_without_words(spark):
    rows = [(i, "a", None if i % 3 else "one two") for i in range(200)] + [(i, "b", " ") for i in range(200, 220)]
    made = spark.createDataFrame(rows, "doc_id long, source string, text string")
    assert sorted(r["doc_id"] for r in mixing.mixture(made).collect()) == list(range(220))
    assert sorted(r["doc_id"] for r in mixing.mixture(made.where("source = 'b'")).collect()) == list(range(200, 220))


def test_mixing_keeps_passes_apart(spark):
    made = spark.range(600).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 500, "big").otherwise("small").alias("source"), F.lit("a b c d").alias("text"))
    small = [r["doc_id"] for r in mixing.mix(made, max_repeats=2.0).collect() if r["source"] == "small"]
    assert len(small) > 190 and len(set(small[:100])) == 100


def test_packing_many_sources(spark, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    monkeypatch.setattr(packing, "MOST_QUEUES", 4)
    made = spark.createDataFrame([(i, f"s{i // 20:02}", prose(i, 100)) for i in range(600)], "doc_id long, source string, text string").coalesce(2)

    def middles(shares: dict[str, float] | None) -> dict[str, float]:
        """How far into the corpus the tokens of each source lie on average, from 0 to 1."""
        pieces = sorted((p["sequence_id"] * 256 + p["offset"], p["length"], p["source"]) for p in packing.pack(made, path, 2, 256, shares, with_ids=False).collect())
        assert [at for at, *_ in pieces] == np.cumsum([0] + [n for _, n, _ in pieces[:-1]]).tolist()
        end = pieces[-1][0] + pieces[-1][1]
        return {s: sum(at * n for at, n, x in pieces if x == s) / sum(n for _, n, x in pieces if x == s) / end for s in {x for *_, x in pieces}}

    assert all(0.4 < m < 0.6 for m in middles(None).values())
    # Half of all tokens are to be of one source until it runs out.
    for source in ("s07", "s23"):
        lifted = middles({f"s{i:02}": 1.0 for i in range(30)} | {source: 29.0})
        assert lifted[source] < 0.06 and all(0.4 < m < 0.65 for s, m in lifted.items() if s != source)


def test_packing_keeps_file_order(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    # Later files are larger, and Spark hands out the largest first.
    rows = [(i, "s", prose(i, 20 * (1 + i // 10) ** 2)) for i in range(40)]
    for k in range(4):
        spark.createDataFrame(rows[10 * k : 10 * k + 10], "doc_id long, source string, text string").coalesce(1).write.parquet(f"{tmp_path}/t/k={k}")
    pieces = packing.pack(spark.read.parquet(f"{tmp_path}/t"), path, end_token=2, length=256).collect()
    starts = sorted((p["sequence_id"], p["offset"], p["doc_id"]) for p in pieces if p["start"] == 0)
    assert [i for *_, i in starts] == list(range(40))


def test_nearest(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(600, 8)).astype(np.float32)
    x[50:90] = x[0]
    vectors = [(i, v.tolist()) for i, v in enumerate(x)] + [(700, None), (800, [0.0] * 8), (900, [float("nan")] * 8), (1000, [None] * 8)]
    got = nearest.nearest(spark.createDataFrame(vectors, "vec_id long, embedding array<float>"), F.col("vec_id") % 100 == 0).collect()
    found: dict[int, list] = {}
    for r in sorted(got, key=lambda r: (r["query_id"], r["rank"])):
        found.setdefault(r["query_id"], []).append((r["score"], r["vec_id"]))
    hits = 0
    for q in range(0, 600, 100):
        far = np.sqrt(((x.astype(float) - x[q].astype(float)) ** 2).sum(axis=1))
        hits += len({i for _, i in sorted((d, i) for i, d in enumerate(far) if i != q)[:10]} & {i for _, i in found[q]})
        assert found[q] == sorted(found[q]) and len(found[q]) == 10
    assert set(found) == set(range(0, 600, 100)) and hits >= 54
    assert [i for _, i in found[0]] == list(range(50, 60))


def test_nearest_of_very_large_vectors(spark):
    x = np.random.default_rng(6).normal(size=(60, 4)) * np.repeat([1.0, 1e20, 3e37], 20)[:, None]
    vectors = spark.createDataFrame([(i, v.tolist(), "clash") for i, v in enumerate(x)], "vec_id long, embedding array<double>, ids string")
    got = nearest.nearest(vectors, F.col("vec_id") % 20 == 0, 3).orderBy("query_id", "rank").collect()
    for q in (0, 20, 40):
        far = np.sqrt(((x - x[q]) ** 2).sum(axis=1))
        assert [r["vec_id"] for r in got if r["query_id"] == q] == [i for i in np.argsort(far, kind="stable") if i != q][:3]
    assert nearest.nearest(vectors.limit(0), F.lit(True)).count() == 0


def test_quality_with_one_label(spark, docs, none):
    for label in (0, 1):
        labels = spark.createDataFrame([(1, label), (2, None), (99, 1 - label)], "doc_id long, quality int")
        got = quality.score_quality(docs, labels, F.lit(False)).collect()
        assert {(r["score"], r["predicted"]) for r in got} == {(float(label), label)} and len(got) == docs.count()
    assert quality.score_quality(none, labels, F.lit(False)).count() == 0


def test_columns_with_clashing_names(spark, docs):
    named = docs.withColumns({c: F.lit(c) for c in ("_gone", "_place", "_turn", "_id", "_source", "row", "place")})
    for changed in (mixing.mix(named), line_dedup.drop_repeated_lines(named)):
        assert changed.columns == named.columns and changed.where("_gone = '_gone' and place = 'place'").count() >= docs.count()


def test_personal_data(spark):
    # Made up for the test: none of these belongs to anybody.
    texts = ["Mail a.b@c-d.example.org, or +1 (555) 010-9999", "ip 10.0.0.1 300.1.1.1 card 4111 1111 1111 1111 4111 1111 1111 1112", "iban GB82 WEST 1234 5698 7654 32", "9" * 5000, "a" * 200_000, "é x@y.zz", None, ""]
    got = {r["doc_id"]: r for r in personal_data.personal_data_report(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert got[0]["spans"] == "email:5:24,phone:29:46"
    assert got[1]["spans"].startswith("ip:3:11") and got[1]["n_ip"] == 1
    assert got[2]["spans"] == "iban:5:32" and got[2]["base_sha256"] == hashlib.sha256(b"").hexdigest()
    assert got[5]["spans"] == "email:2:8"
    assert all(got[i]["spans"] == "" for i in (3, 4, 6, 7))


def test_personal_data_context_after(spark):
    # Made up for the test: none of these belongs to anybody.
    texts = ["212-555-0143 (phone)", "078-05-1120 is my social security number", "212-555-0143 " + "x" * 60 + " phone", "078-05-1120"]
    got = {r["doc_id"]: r["spans"] for r in personal_data.personal_data_report(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert got == {0: "local_phone:0:12", 1: "ssn:0:11", 2: "", 3: ""}


def test_quality_held_out(spark, sf01):
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    scored = quality.score_quality(spark.read.parquet(f"{sf01}/documents.parquet"), labels, held_out)
    judged = scored.where("held_out").join(labels.where("quality is not null"), "doc_id").select((F.col("predicted") == F.col("quality")).cast("int").alias("right"))
    assert judged.agg(F.avg("right")).first()[0] > 0.95


def test_quality_without_labels(docs, spark):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert {r["score"] for r in quality.score_quality(docs, labels, F.lit(False)).collect()} == {1.0}


def test_page_text():
    html = "<nav><a href=/>Home</a></nav><article><h1>T &amp; c</h1><p><b>One,\n two.<p>Three<i>d</i> words, here.</article><div class='comments'><p>Nice, thanks.</div><footer>Imprint</footer>"
    assert page_text.main_text(html) == "T & c One, two. Threed words, here."
    assert page_text.main_text("") == ""


@pytest.mark.parametrize("start", ["<body>", "", "</head>", "</head><body>"])
def test_page_text_with_open_head(start):
    html = f"<html><head><meta charset=utf-8><title>Not this</title><style>p {{}}</style>\n{start}<article><h1>Title</h1><p>One, two and three words, here.</p></article>"
    assert page_text.main_text(html) == "Title One, two and three words, here."
