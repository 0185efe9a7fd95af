"""Corpus operators against brute-force versions on small made-up texts."""

import hashlib
import itertools
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from keyedflow.llm import (
    components,
    decontamination,
    disclosure,
    hidden_markov,
    language,
    line_quality,
    packing,
    repeats,
    simhash,
    toxicity,
    warc,
)

# Made-up texts: plain, empty, null, repeated, very long, with characters of several bytes.
RNG = random.Random(5)
VOCABULARY = ["alpha", "Beta", "gamma", "délta", "epsilon", "zeta", "ETA", "théta", "iota", "kappa", "λ", "mu", "nu", "xi"]


def words(n, rng=RNG):
    return " ".join(rng.choice(VOCABULARY) for _ in range(n))


LONG = words(30_000)
TEXTS = [None, "", " \n ", "!!!", words(40), words(200), words(200), LONG, "one two", "日本 語 🙂 x", words(300)]
TEXTS += [TEXTS[5], TEXTS[5] + " end", TEXTS[6][:-3], words(100) + " " + TEXTS[4] + " " + words(20)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash", i) for i, t in enumerate(TEXTS)] + [(5, TEXTS[5], "clash", 5), (None, words(30), None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, contamination string, n long").repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.limit(0)


def bench(spark):
    rows = [(1, TEXTS[4]), (10, " ".join(TEXTS[5].split()[20:33])), (2, "one two"), (3, None), (None, "mu nu xi mu nu xi nu nu"), (4, "?!"), (4, "never seen")]
    return spark.createDataFrame(rows, "item_id long, text string")


def test_contamination_equals_a_search_for_every_window(spark, docs, nothing):
    items = bench(spark)
    split = lambda t: [w.lower() if w.isascii() else w for w in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", t or "")]
    windows = {}
    for item, text in items.collect():
        w = split(text)
        for i in range(max(0, len(w) - min(13, len(w)) + 1) if w else 0):
            windows.setdefault(tuple(w[i : i + 13]), set()).add(item)
    expected = []
    for doc_id, text, *_ in docs.collect():
        w, hit, found = split(text), set(), set()
        for size in {len(k) for k in windows}:
            for i in range(len(w) - size + 1):
                if (ids := windows.get(tuple(w[i : i + size]))) is not None:
                    hit.update(range(i, i + size))
                    found |= ids
        expected.append((doc_id, len(w), len(hit), tuple(sorted(str(i) for i in found if i is not None))))
    got = decontamination.contamination(docs, items).select("doc_id", "contamination.*").collect()
    assert Counter((r[0], r[1], r[2], tuple(r[3])) for r in got) == Counter(expected)
    assert sum(e[2] > 0 for e in expected) > 4
    assert decontamination.contamination(nothing, items).count() == 0
    assert decontamination.contamination(docs, items.limit(0)).where("contamination.n_hit > 0").count() == 0


def test_near_duplicates_equal_a_comparison_of_all_pairs(spark, docs, nothing):
    rng = random.Random(3)
    base = rng.getrandbits(64)
    prints = {base ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(150)} | {rng.getrandbits(64) for _ in range(200)} | {0, 1, 1 << 63}
    signed = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    df = spark.createDataFrame([(p, i) for i, p in enumerate(signed)], "fp long, head long")
    for distance in (1, 2):
        edges = simhash.close_fingerprints(df, distance).collect()
        bits = np.array(signed, dtype=np.int64).view(np.uint64)
        assert all(np.bitwise_count(bits[u] ^ bits[v]) <= distance for u, v in edges)
        close = [(i, j) for i in range(len(bits)) for j in range(i) if np.bitwise_count(bits[i] ^ bits[j]) <= distance]
        assert _roots(edges, len(bits)) == _roots(close, len(bits))
    found = simhash.near_duplicates(docs)
    by_id = {r.doc_id: r.component_id for r in found.collect()}
    assert found.count() == docs.count() and by_id[None] is None
    assert by_id[11] == by_id[5] == 5 and by_id[2] == by_id[1] == by_id[0] == 0
    assert simhash.near_duplicates(nothing).count() == 0


def _roots(edges, n):
    parent = list(range(n))

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for u, v in edges:
        a, b = find(u), find(v)
        parent[max(a, b)] = min(a, b)
    return [find(i) for i in range(n)]


def test_components_follow_long_chains_and_large_stars(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(200, 400)] + [(7, 7), (None, 3), (500, 499), (499, 500)]
    got = dict(components.connected_components(spark.createDataFrame(edges, "u long, v long")).collect())
    assert got == {i: 0 for i in range(1, 61)} | {i: 100 for i in range(200, 400)} | {500: 499}


@pytest.mark.parametrize("keep_first", [False, True])
@pytest.mark.parametrize("block_bytes", [repeats.BLOCK_BYTES, 500])  # the small one sends most hashes to digests
def test_repeats_equal_a_count_of_all_strings(spark, docs, nothing, keep_first, block_bytes, monkeypatch):
    monkeypatch.setattr(repeats, "BLOCK_BYTES", block_bytes)
    extra = spark.createDataFrame([(100, "ab" * 400), (101, TEXTS[7][5000:5600] + "é" * 300), (102, "ab" * 400)], "doc_id long, text string")
    table = docs.select("doc_id", "text").union(extra)
    size, rows = 60, [(i, (t or "").encode()) for i, t in table.collect()]
    counts = Counter(d[j : j + size] for _, d in rows for j in range(len(d) - size + 1))
    first = {}
    for doc_id, data in sorted(set(rows), key=lambda r: (r[0] is not None, r[0])):
        for j in range(len(data) - size + 1):
            first.setdefault(data[j : j + size], (doc_id, j))
    expected = []
    for doc_id, data in rows:
        hit = np.zeros(len(data), dtype=bool)
        for j in range(len(data) - size + 1):
            if first[data[j : j + size]] != (doc_id, j) if keep_first else counts[data[j : j + size]] > 1:
                hit[j : j + size] = True
        runs = int((np.diff(np.r_[0, hit.astype(int)]) == 1).sum())
        expected.append((doc_id, np.frombuffer(data, np.uint8)[~hit].tobytes(), len(data), int(hit.sum()), runs))
    found = repeats.remove_repeats(table, size, keep_first).collect()
    assert Counter(tuple(map(lambda v: bytes(v) if isinstance(v, bytearray) else v, r)) for r in found) == Counter(expected)
    assert repeats.remove_repeats(nothing, keep_first=keep_first).count() == 0


@pytest.mark.parametrize("size", [5, 7, 20, 60])
def test_previous_factors_equal_a_search(size):
    rng = random.Random(size)
    data = bytes(rng.choice(b"ab") for _ in range(150)) + b"a" * 80 + bytes(rng.choice(b"abc\x00") for _ in range(100))
    data += data[20:130]
    starts = [i for i in range(len(data) - size + 1) if i % 5]
    common = lambda a, b: next((k for k in range(size) if data[a + k] != data[b + k]), size)
    longest, _ = repeats.previous_factors(np.frombuffer(data, dtype=np.uint8), np.array(starts), size)
    assert longest.tolist() == [max((common(i, j) for j in starts if j < i), default=0) for i in starts]
    whole, _ = repeats.previous_factors(np.frombuffer(data, dtype=np.uint8), np.array(starts), size, whole=True)
    assert whole.tolist() == [n if n == size else 0 for n in longest]


def test_personal_data_and_revealing_terms(spark, nothing):
    # Made-up addresses and numbers.  The nickname is only ever used beside one address.
    one = "mail jo.x@mail.example.com or call +1 (555) 010-9999, host 10.0.0.1, not 10.0.0.999, card 4111 1111 1111 1111 not 4111111111111112"
    rows = [(i, f"{w} writes the zorbulon via jo.x@mail.example.com {w}") for i, w in enumerate(["red", "green", "blue", "pink"])]
    rows += [(i, f"{w} reads the paper {w}") for i, w in enumerate(["red", "green", "blue", "pink", "grey", "black"], 10)]
    rows += [(20, one), (21, None), (22, ""), (23, "1" * 30_000), (24, "a" * 30_000 + "@"), (25, "Zorbulon alone"), (20, one)]
    found = disclosure.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "disclosure.*").collect()
    by_id = {r.doc_id: r for r in found}
    assert len(found) == len(rows)
    assert by_id[20].text == "mail [EMAIL] or call [PHONE], host [IP], not 10.0.0.999, card [CARD] not 4111111111111112"
    assert [(s.start, s.end) for s in by_id[20].email] == [(one.index("jo.x"), one.index(" or call"))]
    assert by_id[25].text == "[TERM] alone" and by_id[0].text == "red writes the [TERM] via [EMAIL] red".replace("writes", "[TERM]").replace("via", "[TERM]")
    assert by_id[10].text == "red reads the paper red" and by_id[21].text == "" and by_id[23].text == "1" * 30_000
    assert disclosure.sanitise(nothing).count() == 0


def test_a_name_beside_an_address_given_twice_is_hidden(spark):
    # Made-up names and addresses.  The last address is given once, and a copy of its text adds nothing.
    texts = ["Write to Quixolan at q@mail.example.com today", "The office of Quixolan, q@mail.example.com, is closed", "Quixolan called"]
    texts += ["The office is closed today", "Write to the office at noon", "We write today", "It is closed at noon", "The shop is open"]
    texts += ["Brimwald has 10.1.2.3"] * 2
    found = disclosure.sanitise(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    by_id = {r.doc_id: r.text for r in found.select("doc_id", "disclosure.text").collect()}
    assert by_id[0] == "Write to [TERM] at [EMAIL] today" and by_id[2] == "[TERM] called"
    assert by_id[1] == "The office of [TERM], [EMAIL], is closed"
    assert by_id[8] == by_id[9] == "Brimwald has [IP]"


def test_archives_come_back_whole(spark, tmp_path):
    big = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 100
    pages = [(1, "http://a.example/", big), (2, None, big), (3, "http://b.example/\r\nX: y", "short"), (4, "u", "short"), (5, "u", None), (6, "u", big), (6, "u", big)]
    path = str(tmp_path / "archives")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path, records_per_file=4)
    captures = warc.assemble_captures(warc.read_records(spark, path)).collect()
    assert len(captures) == len(pages) and all(c.request and c.metadata for c in captures)
    by_id = {int(c.response.record_id.split(":")[3]): c.response for c in captures}
    for page_id, _, html in pages:
        payload, got = (html or "").encode(), by_id[page_id]
        assert (got.payload_length, got.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert got.record_type == ("revisit" if page_id < 3 else "response")
        assert bytes(got.content) == (b"" if page_id < 3 else payload)
    assert by_id[1].refers_to == by_id[6].record_id


def test_packing_keeps_every_token_and_fills_sequences(spark, docs, nothing):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, limit = Tokenizer.from_file(path), 256
    pieces = packing.tokenize(docs, path, limit)
    rows = packing.pack(pieces, limit).toPandas()
    assert rows.groupby("sequence_id").length.sum().max() <= limit
    assert rows.sequence_id.nunique() <= 1.02 * rows.length.sum() / limit + 2
    ordered = rows.sort_values(["sequence_id", "offset"])
    assert (ordered.groupby("sequence_id").length.cumsum() - ordered.length == ordered.offset).all()
    for i, text in enumerate(TEXTS):
        if i != 5:  # this id is given twice
            ids = b"".join(rows[rows.doc_id == i].sort_values("piece").ids)
            assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
    assert packing.pack(packing.tokenize(nothing, path, limit), limit).count() == 0


def test_word_ids_equal_those_of_whole_texts():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as f:
        known = packing.WordIds(f.read())
    for text in ["  a  b ", " a", "a ", "\n b\n\n c \t d", "x <|endoftext|> y", "don't we'll 's", "é è    z", "a\0 b", "a \n b", "日本 語 🙂 x"]:
        ids = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
        assert np.frombuffer(known.encode(text), "<u4").tolist() == ids


def test_language_model_sums_to_one_and_counts_all_words(spark, docs, nothing):
    training = docs.where("doc_id <> 4")
    counts = hidden_markov.word_counts(training)
    seen = Counter(w for r in training.collect() for w in hidden_markov.tokens(r.text))
    assert {w.encode(): n for w, n in counts.collect()} == dict(seen)
    assert len(hidden_markov.first_model(counts)[0].start) == 6
    first, emissions = hidden_markov.first_model(counts, states=3)
    encoded = hidden_markov.encode(docs, first)
    model, emissions = hidden_markov.train(encoded.where("doc_id <> 4"), first, emissions, rounds=3)
    ids = np.arange(len(model.sums))
    single = 10.0 ** hidden_markov.forward(model, model.emissions(ids, np.zeros((1, 3))), np.ones(len(ids), dtype=int))
    assert single.sum() == pytest.approx(1, abs=1e-4)
    for r in hidden_markov.score(encoded, model, emissions).where("doc_id is not null").collect():
        tokens = hidden_markov.tokens(TEXTS[r.doc_id])
        total = sum(seen.values()) + 0.1 * (len(seen) + 1)
        assert (r.n_tokens, r.n_known) == (len(tokens), sum(t in seen for t in tokens))
        assert r.base_score == pytest.approx(sum(np.log10((seen[t] + 0.1) / total) for t in tokens), rel=1e-6)
    assert hidden_markov.score(hidden_markov.encode(nothing, first), model, emissions).count() == 0


def test_language_model_learns_the_states_of_rare_words(spark, monkeypatch):
    # Made-up texts of two topics.  All but the five most frequent words have their emissions in a table.
    rng = random.Random(1)
    topics = [[f"{t}{i}" for i in range(40)] for t in "ab"]
    texts = [(i, " ".join(rng.choice(topics[i % 2]) if rng.random() < 0.8 else f"common{rng.randrange(4)}" for _ in range(50))) for i in range(200)]
    table = spark.createDataFrame(texts, "doc_id long, text string")
    counts = hidden_markov.word_counts(table)
    results = []
    for held in (5, 200_000):
        monkeypatch.setattr(hidden_markov, "HELD_WORDS", held)
        first, emissions = hidden_markov.first_model(counts, states=2)
        assert len(first.counts) == min(held, 85)
        encoded = hidden_markov.encode(table, first).coalesce(1)
        model, emissions = hidden_markov.train(encoded, first, emissions, rounds=12)
        assert emissions.count() == 85 - len(first.counts)
        results.append({r.doc_id: r for r in hidden_markov.score(encoded, model, emissions).collect()})
    few, all_held = results
    assert all(few[i].base_score == pytest.approx(all_held[i].base_score) for i in few)
    # Knowing the topic halves the words to choose from: about 0.3 for each of its 40 words.
    assert all(np.mean([r.score - r.base_score for r in rows.values()]) > 6 for rows in results)


def test_language_model_learns_each_text_from_its_own_start(monkeypatch):
    rng = np.random.default_rng(2)
    start, move, lengths = rng.dirichlet([1] * 3), rng.dirichlet([1] * 3, 3), np.array([3, 1, 6, 2])
    model = hidden_markov.Model(start, move, np.zeros((1, 3)), np.zeros(3), {}, 0, 0)
    seen = rng.random((lengths.sum(), 3)).astype(np.float32)
    first, moves, states = np.zeros(3), np.zeros((3, 3)), np.zeros((len(seen), 3))
    for begin, n in zip(np.cumsum(lengths) - lengths, lengths):
        paths = {p: start[p[0]] * np.prod([move[a, b] for a, b in zip(p, p[1:])]) * np.prod([seen[begin + t, k] for t, k in enumerate(p)]) for p in itertools.product(range(3), repeat=int(n))}
        for p, share in paths.items():
            share /= sum(paths.values())
            first[p[0]] += share
            for t, k in enumerate(p):
                states[begin + t, k] += share
                if t:
                    moves[p[t - 1], k] += share
    got = hidden_markov.learn(model, seen, lengths)
    assert all(np.allclose(a, b, atol=1e-4) for a, b in zip(got, (first, moves, states)))
    # In parts of four tokens, the text of six is cut once, and no move is lost.
    monkeypatch.setattr(hidden_markov, "PART_TOKENS", 4)
    in_parts = hidden_markov.learn(model, seen, lengths)
    assert in_parts[0].sum() == pytest.approx(4, abs=1e-4) and in_parts[2].sum() == pytest.approx(12, abs=1e-4)
    assert in_parts[1].sum() == pytest.approx(8, abs=1e-4)


def test_lines_are_judged_before_documents():
    good = "A first line of running text that ends well. " + words(20)
    bad = "home | about | news | help | more | login"
    got = line_quality.assess(f"{good}\n{bad}\n\n{good}")
    assert (got["n_dup_lines"], got["removed_lines"], got["clean_text"]) == (1, 2, f"{good}\n")
    assert not line_quality.assess("\n".join([bad] * 5))["kept"] and not line_quality.assess(None)["kept"]
    repeated = [b"a", b"b", b"c", b"d", b"e", b"x", b"a", b"b", b"c", b"d", b"e", b"y"]
    assert line_quality.repeated_words(repeated) == 10 and line_quality.repeated_words([b"a"] * 7) == 7


def test_quality_language_and_toxicity_hold_on_unseen_documents(spark):
    from conftest import data_dir

    folder = data_dir("sf0.1")
    table = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    unseen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    samples = language.language_samples(table.where(~unseen))
    model = toxicity.fit_toxicity(table.where(~unseen), labels)
    scored = table.where(unseen).select("doc_id", "lang", language.identify_language(samples, F.col("text")).alias("l"), toxicity.toxicity(model, F.col("text")).alias("t"))
    assert scored.select(F.avg((F.col("l.lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.97
    right = scored.join(labels, "doc_id").groupBy("toxic").agg(F.avg(((F.col("t") >= 0.7).cast("int") == F.col("toxic")).cast("int"))).collect()
    assert dict(right)[0] > 0.98 and dict(right)[1] > 0.7  # few toxic texts here, and most of their words are seen once
    kept = line_quality.assess_lines(table).join(labels, "doc_id").where("not base_failed")
    assert kept.select(F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int"))).first()[0] > 0.98


def test_language_samples_do_not_depend_on_how_texts_begin(spark):
    # Made-up texts; those of one source share a header that sorts before all others.
    texts = [("aaa header " if i % 2 else "text ") + f"{words(60)} end" for i in range(200)]
    sample = language.language_samples(spark.createDataFrame([("xx", t) for t in texts], "lang string, text string"), max_chars=10_000)["xx"].split()
    assert sample.count("header") > 5 and sample.count("text") > 5
    assert abs(sample.count("end") - sample.count("header") - sample.count("text")) <= 1


def test_texts_stay_if_no_language_is_labelled(spark):
    table = spark.createDataFrame([(1, "some text", None), (2, "!? 12", None), (3, None, None), (4, "日本", None)], "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, table, "").collect()
    assert sorted((r.doc_id, r.lang) for r in kept) == [(1, None), (4, None)]


def test_odd_texts_have_a_language_and_a_toxicity(spark, docs):
    samples = {"en": " the cat and the dog ", "fr": " le chat et le chien "}
    got = docs.select("doc_id", language.identify_language(samples, F.col("text")).alias("l")).collect()
    by_id = {r.doc_id: r.l for r in got}
    assert all(by_id[i].lang_pred == "und" and by_id[i].score == 0 for i in (0, 1, 2, 3)) and by_id[4].lang_pred in samples
    model = toxicity.train(["you awful fool", "a fine day", None], [1, 0, 0])
    assert all(0 <= r[0] <= 1 for r in docs.select(toxicity.toxicity(model, F.col("text"))).collect())
