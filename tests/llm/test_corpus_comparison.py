"""Resampling, source divergence, neighbour search, packing in groups, phrases and captures against brute-force versions on small made-up rows."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from keyedflow.llm import language, neighbours, packing, queries, resampling, source_divergence, warc

LOWER = {i: i + 32 for i in range(65, 91)}
VOCABULARY = ["alpha", "Beta", "gamma", "délta", "r2d2", "ZETA", "ÉTA", "日本", "x-ray", "it's", "a", "🙂", "mu,nu", "12"]


def made_up_texts(seed=3):
    rng = random.Random(seed)
    texts = [" ".join(rng.choice(VOCABULARY) for _ in range(rng.choice([1, 3, 25, 60]))) for _ in range(60)]
    return [None, "", " \n\t", "!?", "w" * 70_000, *texts, texts[0], texts[1] + "\x00end", " ".join(VOCABULARY) * 500]


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with odd neighbours: columns with clashing names, repeated rows, no id, null language and source."""
    rng = random.Random(4)
    rows = [(i, t, rng.choice(["en", "en", "de", None]), rng.choice(["a", "b", "c", None, ""]), i, "x") for i, t in enumerate(made_up_texts())]
    rows += [rows[7], rows[7], rows[9], (None, "alpha " * 30, "de", "only", 1, "x"), (900, None, "fr", "b", 1, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score long, term string").repartition(4).cache()


def test_crc_of_joined_strings_follows_from_the_parts():
    rng = random.Random(1)
    pairs = [(rng.randbytes(rng.choice([0, 1, 5, 900])), rng.randbytes(n)) for n in [0, 1, 2, 3, 4, 9, 255, 256, 70_001]]
    left = np.array([zlib.crc32(a) for a, _ in pairs], dtype=np.uint32)
    right = np.array([zlib.crc32(b) for _, b in pairs], dtype=np.uint32)
    joined = resampling.CrcAppender().join(left, right, np.array([len(b) for _, b in pairs]))
    assert joined.tolist() == [zlib.crc32(a + b) for a, b in pairs]


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    return len(words), [zlib.crc32(f.encode()) % 500 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def test_resampling_equals_plain_counts(spark, docs):
    target = ["alpha beta it's 12", None, "日本 日本 never seen"]
    found = resampling.resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent=40, min_words=3, buckets=500)
    got = found.collect()
    rows = [(r.doc_id, *features(r.text)) for r in docs.collect()]
    s, t = (Counter(b for f in all_features for b in f) for all_features in ([r[2] for r in rows], [features(x)[1] for x in target]))
    total_s, total_t = s.total(), t.total()
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (total_s + 500) / ((s[b] + 1) * (total_t + 500)))) for b in s}

    def score(doc_id, weight):
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        return None if doc_id is None else weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))

    want = [(i, n, len(f), w := sum(gain[b] for b in f) // len(f) if f else 0, score(i, w)) for i, n, f in rows]
    assert Counter(tuple(r)[:5] for r in got) == Counter(want)
    able = [r for r in want if r[1] >= 3]
    order = sorted((r for r in able if r[0] is not None), key=lambda r: (-r[4], r[0]))[: 40 * len(able) // 100]
    assert sorted((r.rank, r.doc_id) for r in got if r.rank) == [(i + 1, r[0]) for i, r in enumerate(order)]


def test_resampling_of_empty_tables(spark, docs):
    nothing, target = docs.limit(0), spark.createDataFrame([("alpha",)], "text string")
    assert resampling.resample(nothing, target).count() == 0
    assert resampling.resample(docs, nothing).count() == docs.count()
    assert resampling.resample(docs, target, percent=0).where("rank is not null").count() == 0


def divergence(rows):
    counts, within = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = [t.translate(LOWER) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(terms)
        within[lang or ""].update(set(terms))
    for lang, docs_of in within.items():
        kept = [t for t, n in docs_of.items() if n >= 3]
        groups = {s: c for (other, s), c in counts.items() if other == lang}

        def shares(count):
            size = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (count[t] + 1) // size for t in kept}

        p = {s: shares(c) for s, c in groups.items()}
        q = shares(sum(groups.values(), Counter()))
        for s in groups:
            pairs = [(-sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o) for o in groups if o != s]
            terms = [(-((p[s][t] - q[t]) ** 2 // q[t]), t) for t in kept if groups[s][t] and p[s][t] > q[t]]
            for part, found in (("pair", pairs), ("term", terms)):
                ranked = sorted(found, key=lambda r: (r[0], r[1].encode()))
                yield from ((lang, s, part, item, -v, i + 1) for i, (v, item) in enumerate(ranked) if part == "pair" or i < 5)


@pytest.mark.parametrize("held", [1, source_divergence.HELD_CHUNKS])
def test_source_divergence_equals_plain_counts(docs, held, monkeypatch):
    monkeypatch.setattr(source_divergence, "HELD_CHUNKS", held)
    got = [tuple(r) for r in source_divergence.source_divergence(docs, top_terms=5).collect()]
    want = list(divergence([(r.text, r.lang, r.source) for r in docs.collect()]))
    assert sorted(got) == sorted(want) and len(want) > 40


def test_source_divergence_without_shared_terms(spark, docs):
    assert source_divergence.source_divergence(docs.limit(0)).count() == 0
    rows = [(None, "en", "a"), ("once", "en", "b")]
    got = source_divergence.source_divergence(spark.createDataFrame(rows, "text string, lang string, source string")).collect()
    assert sorted(map(tuple, got)) == [("en", "a", "pair", "b", 0, 1), ("en", "b", "pair", "a", 0, 1)]


def vector_rows():
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(6, 12))
    vectors = [(centres[i % 6] + rng.normal(size=12) / 3).tolist() for i in range(900)]
    rows = [(i, v, i) for i, v in enumerate(vectors)]
    rows += [(1000 + i, vectors[3], 0) for i in range(300)]  # a third are copies
    rows += [(2000, None, 0), (2001, [0.0] * 12, 0), (2002, [float("nan")] * 12, 0), (2003, [None] * 12, 0), (2004, [float("inf")] * 12, 0)]
    return rows + [(None, vectors[1], 0), (2005, [1.0, 2.0], 0), (2010, [1.0, 3.0], 0), rows[20], rows[21]]


def brute_neighbours(rows, k, every):
    valid = {i: np.array(v) for i, v, _ in rows if i is not None and v and None not in v and np.isfinite(v).all() and np.any(v)}
    for i in (i for i in valid if i % every == 0):
        found = sorted((float(np.sqrt(((valid[i] - v) ** 2).sum())), j) for j, v in valid.items() if j != i and len(v) == len(valid[i]))
        yield from ((i, r + 1, j, round(d, 12)) for r, (d, j) in enumerate(found[:k]))


def test_neighbours_equal_a_full_search_and_are_mostly_found_with_a_factor(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LEAST_SHARD", 300)
    rows = vector_rows()
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, shard long").repartition(3)
    queries = vectors.where("vec_id % 5 = 0")
    want = set(brute_neighbours(rows, 7, 5))
    exact = neighbours.nearest_neighbours(vectors, queries, k=7, factor=1.0).collect()
    assert {(r.query_id, r.rank, r.vec_id, round(r.score, 12)) for r in exact} == want and len(exact) == len(want)
    quick = neighbours.nearest_neighbours(vectors, queries, k=7, factor=3.0).collect()
    assert len(quick) == len(want)
    assert len({(r.query_id, r.vec_id) for r in quick} & {(q, v) for q, _, v, _ in want}) >= 0.9 * len(want)
    assert neighbours.nearest_neighbours(vectors.limit(0), queries).count() == 0
    assert neighbours.nearest_neighbours(vectors, queries.limit(0)).count() == 0


def test_packing_in_many_groups_leaves_no_gaps(spark):
    """Many groups share a task, and their borders lie within its batches."""
    rng = random.Random(2)
    rows = [(i // 3, i % 3, rng.choice([1, 5, 90, 100, rng.randint(1, 100)]), "clash") for i in range(4_000)]
    pieces = spark.createDataFrame(rows, "doc_id long, piece int, length long, packing_group string")
    batch = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 70)
    try:
        packed = packing.pack(pieces, capacity=100, group_pieces=150).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    assert Counter(tuple(r)[:4] for r in packed) == Counter(rows)
    sequences = defaultdict(list)
    for r in packed:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        assert [at for at, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 100
    assert len(sequences) < 1.15 * sum(r[2] for r in rows) / 100


def test_phrases_equal_a_plain_greedy_parse():
    rng = random.Random(6)
    for _ in range(300):
        sample = "".join(rng.choice("ab é") for _ in range(rng.randint(0, 30)))
        text = "".join(rng.choice("ab éxy") for _ in range(rng.randint(0, 15)))
        count, at = 0, 0
        while at < len(text):
            length = max((n for n in range(1, len(text) - at + 1) if text[at : at + n] in sample), default=1)
            count, at = count + 1, at + length
        assert language.SuffixAutomaton(sample).phrases(text) == count, (sample, text)


def test_texts_without_letters_have_no_language():
    parser = language.CrossParser({"en": " the cat ", "fr": " le chat "})
    assert [parser.identify(t)[0] for t in (None, "", "½ ²", "12 _", "½ the cat")] == ["und"] * 4 + ["en"]


def test_captures_lack_what_the_archives_lack(spark, tmp_path):
    pages = [(i, f"http://made.up/{i}", "text " * n) for i, n in enumerate([0, 3, 400, 400])] + [(None, None, "no id")]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    rows = queries.archive_round_trip(spark, str(tmp_path)).collect()
    assert sorted((r.page_id if r.page_id is not None else -1, r.record_type, r.refers_to) for r in rows) == [
        (-1, "response", None), (0, "response", None), (1, "response", None), (2, "revisit", 3), (3, "response", None)
    ]
    assert all(r.request_id.startswith("<urn:capture:request:") and r.metadata == "charset: utf-8\r\n" for r in rows)
    warc.write_archives(spark.read.parquet(str(tmp_path / "pages.parquet")), str(tmp_path / "archives"))
    records = warc.read_records(spark, str(tmp_path / "archives"))
    without = warc.assemble_captures(records.where("not (record_type = 'request' and target_uri like '%/1')")).collect()
    assert [r.response.target_uri for r in without if r.request is None] == ["http://made.up/1"]
