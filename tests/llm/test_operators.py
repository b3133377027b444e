"""The training-data operators on small rows made up for these tests, odd ones included."""

from __future__ import annotations

import hashlib
import math
import re
import zlib

import numpy as np
import pytest

import corpus_pipeline
from fxrates.llm import decontamination, embedding_dedup, language_model, licenses, line_dedup, packing, quality, similarity_join, token_files, toxicity
from fxrates.llm.tokens import tokenizer_file

DOCS = "doc_id bigint, text string, source string, n_shingles string, quality string"
#: A null, an empty, a blank, a one-word and a very long text, and exact copies.
WORDS = [f"w{i}" for i in range(400)]
TEXTS = [None, "", "  \n", "word", " ".join(WORDS), " ".join(WORDS), " ".join(WORDS[:-1] + ["Other"]), " ".join(WORDS[200:] * 100)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "s", "clash", None) for i, t in enumerate(TEXTS)], DOCS).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def expected_ids():
    from tokenizers import Tokenizer

    encode = Tokenizer.from_file(tokenizer_file()).encode
    return [np.array([*encode(t or "", add_special_tokens=False).ids, 2], "<u4") for t in TEXTS]


def test_packing_is_a_round_trip(docs, none):
    ids, sequences, covered = expected_ids(), {}, {}
    for r in packing.pack(docs, tokenizer_file(), size=512).collect():
        piece = ids[r.doc_id][r.start : r.start + r.length]
        assert zlib.crc32(piece.tobytes()) == r.ids_crc32 and r.doc_tokens == len(ids[r.doc_id])
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        covered.setdefault(r.doc_id, []).append((r.start, r.length))
    for parts in [*sequences.values(), *covered.values()]:
        at = 0
        for start, length in sorted(parts):
            assert start == at
            at += length
    assert max(sum(n for _, n in s) for s in sequences.values()) <= 512
    assert {d: sum(n for _, n in c) for d, c in covered.items()} == {i: len(x) for i, x in enumerate(ids)}
    assert packing.pack(none, tokenizer_file()).count() == 0


def test_token_files_hold_the_ids(spark, docs, none, scratch):
    token_files.write_token_files(docs, f"{scratch}/ids", tokenizer_file())
    rows, before = sorted(token_files.token_digest(token_files.read_token_files(spark, f"{scratch}/ids")).collect()), 0
    for row, ids in zip(rows, expected_ids(), strict=True):
        assert (row.start, row.n_tokens, row.ids_crc32) == (before, len(ids), zlib.crc32(ids.tobytes()))
        before += len(ids)
    token_files.write_token_files(none, f"{scratch}/none", tokenizer_file())
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0


def test_similar_documents(docs, none):
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity_join.similar_documents(docs).collect()}
    assert found == {0: (0, 0), 1: (0, 1), 2: (0, 2), 3: (1, 3), 4: (396, 4), 5: (396, 4), 6: (396, 4), 7: (200, 7)}
    assert similarity_join.similar_documents(none).count() == 0


def similar_by_all_pairs(rows, k, percent):
    """Set sizes and components from comparing every pair of texts."""
    sets, component = {}, {}
    for i, text in rows:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[j : j + k]) for j in range(max(len(words) - k + 1, min(len(words), 1)))}
        component[i] = i
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = {i: low if c == high else c for i, c in component.items()}
    return {(i, len(sets[i]), c) for i, c in component.items()}


@pytest.mark.parametrize(("k", "percent", "block"), [(5, 80, 4000), (3, 90, 4000), (1, 80, 8), (2, 50, 4000), (3, 100, 4000)])
def test_similar_documents_are_those_of_all_pairs(spark, monkeypatch, k, percent, block):
    """Texts of every size, changed in more and more places, and strangers that quote one passage."""
    monkeypatch.setattr(similarity_join, "BLOCK_DOCUMENTS", block)
    random = np.random.default_rng(k * percent)
    quoted, texts = list(map(str, random.integers(0, 10**6, 12))), [None, "", "One", "one"]
    for size in [2, 3, 4, 5, 6, 7, 9, 11, 14, 18, 19, 20, 25, 40, 60, 90, 150, 400]:
        words = list(map(str, random.integers(0, 10**6, size)))
        texts += [" ".join(words), " ".join(words + quoted)]
        for _ in range(7):
            at = random.integers(0, len(words) + 1)
            words = words[:at] + [["x"], [], ["y", "z"]][random.integers(3)] + words[at + random.integers(2) :]
            texts.append(" ".join(words))
    rows = [(int(i), t) for i, t in zip(random.permutation(len(texts)), texts)]
    docs = spark.createDataFrame(rows + rows[:40], "doc_id bigint, text string")
    found = similarity_join.similar_documents(docs, k, percent).collect()
    assert len(found) == len(rows) + 40
    assert set(map(tuple, found)) == similar_by_all_pairs(rows, k, percent)


def test_a_common_quotation_makes_no_neighbourhood(spark):
    """Each text quotes the next one, so that a shared passage would chain all of them."""
    random = np.random.default_rng(4)
    parts = [list(range(at, at + 30)) for at in range(0, 30_000, 30)]
    sets = [np.unique(similarity_join.mix(np.array(a + b[:6] + random.integers(10**6, 10**9, 150).tolist(), np.uint64))) for a, b in zip(parts, parts[1:])]
    rows = [(i, len(x), x.view(np.int64).tolist()) for i, x in enumerate(sets)]
    sets = spark.createDataFrame(rows, "doc_id bigint, n_shingles bigint, shingles array<bigint>")
    assert similarity_join._neighbourhoods(sets, 80).count() < 20


def test_repeated_runs_go_and_the_first_stays(spark, docs, none):
    passage, own = " ".join(WORDS[:60]), "only here"
    texts = [f"{own} 1\n{passage}\nend", f"{own} 2\n\n{passage.upper()}\nshort", "short", None]
    rows = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id bigint, text string, removed_lines string")
    found = {r.doc_id: (r.text, r.removed_lines) for r in line_dedup.remove_repeated_lines(rows).collect()}
    assert found == {0: (texts[0], 0), 1: (f"{own} 2\n\nshort", 1), 2: ("short", 0), 3: (None, 0)}
    assert line_dedup.remove_repeated_lines(docs).count() == len(TEXTS)
    assert line_dedup.remove_repeated_lines(none).count() == 0


def test_rows_with_repeated_or_missing_ids_lose_nothing_unrelated(spark):
    passage, other = " ".join(WORDS[:60]), " ".join(WORDS[100:160])
    texts = [(1, f"{passage}\nend"), (1, f"{other}\nend"), (2, passage), (None, f"{other}\nmore"), (None, "no copy"), (2, passage), (None, None)]
    rows = spark.createDataFrame([(*t, "clash", n) for n, t in enumerate(texts)], "doc_id bigint, text string, _runs string, runs int")
    found = {r.runs: (r.doc_id, r.text, r._runs, r.removed_lines) for r in line_dedup.remove_repeated_lines(rows).collect()}
    changed = {2: ("", 1), 3: ("more", 1), 5: ("", 1)}
    assert found == {n: (i, changed.get(n, (t, 0))[0], "clash", changed.get(n, (t, 0))[1]) for n, (i, t) in enumerate(texts)}


def test_repeated_runs_go_to_their_last_line(spark):
    long, short, tail = " ".join(WORDS[:60]), " ".join(WORDS[60:100]), " ".join(WORDS[100:105])
    texts = [f"{long}\n{short}\n{tail}", f"{long}\n{short}\n{tail}", f"own\n{long}\n{short}\nend", f"{short}\n{tail}"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: (r.text, r.removed_lines) for r in line_dedup.remove_repeated_lines(rows).collect()}
    assert found == {0: (texts[0], 0), 1: ("", 3), 2: ("own\nend", 2), 3: (texts[3], 0)}


def test_removed_lines_are_those_of_a_search_for_repeated_runs(spark):
    random = np.random.default_rng(8)
    lines = [" ".join(WORDS[i] for i in random.integers(0, 400, n)) for n in random.integers(1, 9, 12)] + ["", "common", "common"]
    texts = ["\n".join(lines[i] for i in random.integers(0, 15, n)) for n in random.integers(1, 14, 60)]
    for i in range(3, 60, 4):  # a part of an earlier text, between lines of its own
        part = texts[i - 3].split("\n")[random.integers(0, 3) :]
        texts[i] = "\n".join([f"own {i}", *part, texts[i]])
    filled = [[line for line in text.split("\n") if line] for text in texts]
    runs = {}  # every run of lines that is long enough -> its first place
    gone = [set() for _ in texts]
    for d, own in enumerate(filled):
        for a in range(len(own)):
            for b in range(a + 1, len(own) + 1):
                run = tuple(own[a:b])
                if len(" ".join(run).split()) >= 20 and runs.setdefault(run, (d, a)) < (d, a):
                    gone[d].update(range(a, b))
    expected = {}
    for d, text in enumerate(texts):
        numbers = np.cumsum([line != "" for line in text.split("\n")]) - 1
        expected[d] = "\n".join(line for line, n in zip(text.split("\n"), numbers) if not line or n not in gone[d]), len(gone[d])
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: (r.text, r.removed_lines) for r in line_dedup.remove_repeated_lines(rows, min_words=20).collect()}
    assert sum(map(len, gone)) > 50 and found == expected


def test_benchmark_words_are_hit(spark, docs, none):
    items = spark.createDataFrame([(1, " ".join(WORDS[5:17])), (2, "the END"), (3, None), (4, "")], "item_id bigint, text string")
    rows = spark.createDataFrame([(1, "a. " + ", ".join(WORDS[5:16])), (2, " ".join(WORDS[5:14])), (3, "at The end!"), (4, None)], "doc_id bigint, text string")
    found = {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.hit_words) for r in decontamination.contaminated_words(rows, items).collect()}
    assert found == {1: (12, 11, 1, list(range(1, 12))), 2: (9, 0, 0, []), 3: (3, 2, 1, [1, 2]), 4: (0, 0, 0, [])}
    assert decontamination.contaminated_words(none, items).count() == 0
    assert not decontamination.contaminated_words(docs, items.limit(0)).where("contaminated").count()


def hits_by_search(text, items, window):
    """Words, hit places and item ids of a text, from trying every window of every item at every place."""
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, found = split(text), set(), set()
    for item, content in items:
        held = split(content)
        n = min(len(held), window)
        for passage in (held[i : i + n] for i in range(len(held) - n + 1) if n):
            for at in range(len(words) - n + 1):
                if words[at : at + n] == passage:
                    hit |= set(range(at, at + n))
                    found.add(str(item))
    return len(words), sorted(hit), sorted(found)


@pytest.mark.parametrize("shortest", [2, 10])
def test_benchmark_hits_are_those_of_a_full_search(spark, shortest):
    """Few different words, so that fingerprints recur everywhere; items shorter than a window in one of the cases."""
    random = np.random.default_rng(shortest)
    some = lambda n: [["la", "Los", "é", "4", "Éa"][i] for i in random.integers(0, 5, n)]
    items = [(i, " ".join(some(n))) for i, n in enumerate([shortest, shortest + 3, 10, 11, 12, 15, 25, 40])] + [(98, "la " * 14), (99, None)]
    rows = [(0, None), (1, "..."), (2, "LA-" * 30)]
    for i in range(3, 50):
        held = (items[i % 8][1]).split()
        start = random.integers(0, len(held))
        rows.append((i, "; ".join(some(random.integers(0, 12)) + held[start : start + random.integers(1, 30)] + some(random.integers(0, 12)))))
    found = decontamination.contaminated_words(
        spark.createDataFrame(rows, "doc_id bigint, text string"), spark.createDataFrame(items, "item_id bigint, text string")
    )
    expected = {i: hits_by_search(text, items, 10) for i, text in rows}
    assert sum(bool(hit) for _, hit, _ in expected.values()) > 10
    for r in found.collect():
        n, hit, ids = expected.pop(r.doc_id)
        assert (r.n_words, r.hit_words, r.n_hit, r.contaminated, r.n_items) == (n, hit, len(hit), bool(hit), len(ids))
        assert r.items_sha256 == hashlib.sha256(",".join(ids).encode()).hexdigest()
    assert not expected


def test_vector_links_are_nearly_all_of_those_between_all_pairs(spark):
    random = np.random.default_rng(11)
    centres = np.repeat(random.normal(size=(40, 24)), 8, axis=0)
    vectors = (centres + random.normal(size=centres.shape) * random.uniform(0, 0.4, (len(centres), 1))).astype(np.float32)
    vectors[5], vectors[13] = vectors[4], vectors[12] * 2
    labels = random.integers(0, 2, len(vectors))
    table = spark.createDataFrame([(i, v.tolist(), int(n)) for i, (v, n) in enumerate(zip(vectors, labels))], "vec_id bigint, embedding array<float>, label int")
    units = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    linked = (units @ units.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    found = np.array([r.n_links for r in embedding_dedup.near_duplicates(table).orderBy("vec_id").collect()])
    exact = linked.sum(1)
    assert (found <= exact).all() and found.sum() >= 0.98 * exact.sum() > 100


def test_vectors_link_by_cosine_within_a_label(spark):
    near = lambda angle: [math.cos(angle), math.sin(angle)]
    rows = [(1, near(0), 1), (2, near(0.1), 1), (3, near(0), 1), (4, near(0), 2), (5, near(1.5), 1), (6, [0.0, 0.0], 1), (7, None, 1), (8, near(0), None), (9, [1.0, float("nan")], 1), (10, [], 1), (11, [None, 1.0], 1)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embedding_dedup.near_duplicates(table).collect()}
    alone = {i: (0, i, True) for i in range(4, 12)}
    assert found == {1: (2, 1, True), 2: (2, 1, False), 3: (2, 1, False)} | alone
    assert embedding_dedup.near_duplicates(table.limit(0)).count() == 0


def test_license_notices(spark, docs):
    rows = spark.createDataFrame([(1, "Text.\n\nreleased under the mit license!\nMore"), (2, "the License"), (3, None)], "doc_id bigint, text string")
    assert [tuple(r) for r in licenses.license_notices(rows).collect()] == [(1, 1, "MIT", 1.0)]
    assert licenses.license_notices(docs).count() == 0


def test_license_texts_and_notices_across_lines(spark):
    whole = {name: texts[-1] for name, texts in licenses.known_licenses().items() if len(texts[-1]) > 500}
    assert {"MIT", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "Apache-2.0"} <= set(whole)
    around = " ".join(WORDS)
    texts = [f"{around}\n{' '.join(text.split())}\n{around}" for text in whole.values()]
    texts += [f"top\n\n{text}{around}" for text in whole.values()]
    names = [*whole, *whole]
    short = ["The MIT License (MIT)", f"{around} Released under the MIT License. {around}", f"Released under\nthe MIT License\n{around}"]
    rows = spark.createDataFrame(list(enumerate(texts + short)), "doc_id bigint, text string")
    found = sorted(tuple(r) for r in licenses.license_notices(rows).collect())
    expected = [(i, 1, name, 1.0) for i, name in enumerate(names)] + [(len(names) + i, 0, "MIT", 1.0) for i in range(3)]
    assert found == expected


def prose(n, random):
    return " ".join(WORDS[i][::-1] + "abcdefgh"[i % 8 :] for i in random.integers(0, 400, n)) + "."


def test_quality_tells_junk_from_prose_without_labels(spark, none):
    random = np.random.default_rng(1)
    good = [prose(80, random) for _ in range(300)]
    junk = [" ".join(f"{w}%%% $$$" for w in prose(40, random).split()) for _ in range(30)]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate([*good, *junk, None])], "doc_id bigint, text string")
    kept = {r.doc_id for r in quality.score_quality(rows, quality.fit_quality(rows)).where("kept").collect()}
    assert kept == set(range(300))
    assert quality.score_quality(none, quality.fit_quality(none)).count() == 0


def test_accuracies_of_heuristics_come_from_the_votes():
    # The last heuristic's lone junk votes are slips while they are few, and a kind of junk once they are common.
    patterns = np.array([[1, 1, 1, 1, 1], [0, 0, 1, 1, 1], [1, 1, 1, 0, 0], [1, 1, 1, 1, 0]])
    few, many = (quality.vote_model(patterns, np.array([20_000, 1_000, 1_000, n])) for n in (5, 300))
    assert few[3] > 0.7 and many[3] < 0.2
    # The belief weighs the same number of documents in a corpus of any size.
    larger = quality.vote_model(patterns, 100 * np.array([20_000, 1_000, 1_000, 5]))
    assert larger[3] < few[3]
    for prose in (few, many, larger):
        assert prose[0] > 0.9 and max(prose[1:3]) < 0.1


def test_copies_of_a_text_count_once_in_the_quality_fit(spark, monkeypatch):
    random, fitted = np.random.default_rng(5), []
    texts = [prose(80, random) for _ in range(200)]
    rows = spark.createDataFrame([(t,) for t in texts + texts[:20] * 100], "text string")
    monkeypatch.setattr(quality, "_fit", lambda row, feature, share, target: fitted.append(len(target)))
    quality.fit_quality(rows)
    quality.fit_quality(rows, fit_documents=100)
    assert fitted[0] == 200 and 60 < fitted[1] < 140


def test_pipeline_stages_keep_rows_without_an_id_of_their_own(spark, scratch):
    random = np.random.default_rng(6)
    a, b, c, d = (prose(60, random) for _ in range(4))
    rows = [(None, a), (None, b), (1, c), (1, c), (1, d), (0, d), (None, d)]
    spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3).write.parquet(f"{scratch}/docs")
    spark.createDataFrame([("x", b)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.read.parquet(f"{scratch}/docs")
    kept = corpus_pipeline.keep_one_of_similar(spark, docs, scratch)
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(None, a), (None, b), (1, c), (0, d)], key=str)
    clean = corpus_pipeline.drop_benchmark_leaks(spark, docs, scratch)
    assert sorted(map(tuple, clean.collect()), key=str) == sorted([r for r in rows if r[1] != b], key=str)


def test_toxicity_on_held_out_texts(spark, none):
    random = np.random.default_rng(2)
    texts = [prose(60, random) + (" vileword" if i % 5 == 0 else "") for i in range(600)] + [None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(300)], "doc_id bigint, toxic int")
    found = toxicity.score_toxicity(rows, toxicity.fit_toxicity(rows, labels)).collect()
    assert all(r.predicted == (r.doc_id % 5 == 0 and r.doc_id < 600) for r in found) and len(found) == 601
    assert toxicity.score_toxicity(rows, toxicity.fit_toxicity(none, labels.limit(0))).count() == 601


def test_language_model_adds_up_and_learns(spark, none):
    random = np.random.default_rng(3)
    texts = [" ".join(f"{'ab'[i % 2]}{k}" for k in random.integers(0, 30, 40)) for i in range(300)] + [None, "unseen"]
    rows = spark.createDataFrame([(i, t, i % 10 != 0) for i, t in enumerate(texts)], "doc_id bigint, text string, training boolean")
    found = {r.doc_id: r for r in language_model.score_texts(rows, states=2).collect()}
    held = [r for i, r in found.items() if i % 10 == 0 and i < 300]
    assert sum(r.score for r in held) > sum(r.base_score for r in held) + 5 * len(held)
    assert (found[300].n_tokens, found[301].n_tokens) == (1, 2) and len(found) == 302
    assert language_model.score_texts(none.selectExpr("doc_id", "text", "true AS training")).count() == 0


def test_forward_recursion_gives_exact_probabilities():
    random = np.random.default_rng(4)
    model = language_model.Model(random.dirichlet([1, 1]), random.dirichlet([1, 1], 2), random.dirichlet([1, 1, 1], 2).T)
    every = np.array([(i, j, k) for i in range(3) for j in range(3) for k in range(3)])
    logs = model.log10(every.ravel(), np.arange(0, 82, 3))
    assert np.isclose((10**logs).sum(), 1)


def test_expected_counts_are_those_of_whole_sequences():
    random = np.random.default_rng(7)
    model = language_model.Model(random.dirichlet([1, 1]), np.array([[0.99, 0.01], [0.02, 0.98]]), random.dirichlet([1, 1, 1], 2).T)
    symbols, offsets = random.integers(0, 3, 1100), np.array([0, 550, 557, 1100])
    moves, emitted = np.zeros((2, 2)), np.zeros((3, 2))
    for x in (symbols[a:b] for a, b in zip(offsets, offsets[1:])):
        ahead, back = [model.start * model.emissions[x[0]]], [np.ones(2)]
        for s in x[1:]:
            ahead.append(ahead[-1] @ model.moves * model.emissions[s])
        for s in x[:0:-1]:
            back.insert(0, model.moves @ (model.emissions[s] * back[0]))
        total = ahead[-1].sum()
        for t, s in enumerate(x):
            emitted[s] += ahead[t] * back[t] / total
            if t:
                moves += model.moves * np.outer(ahead[t - 1], model.emissions[s] * back[t]) / total
    found = model.expected(symbols, offsets)
    assert np.allclose(found[0], moves) and np.allclose(found[1], emitted)


def test_rows_that_share_an_id_or_have_none(spark):
    """Every row comes back with the result that the operators state for repeated and missing ids."""
    held, other = " ".join(WORDS[:12]), " ".join(WORDS[50:60])
    table = [(1, held, "a"), (1, held, "a"), (1, other, "b"), (None, held, "c"), (2, other, "d")]
    docs = spark.createDataFrame(table, "doc_id bigint, text string, score string")
    items = spark.createDataFrame([("x", held)], "item_id string, text string")
    hits = decontamination.contaminated_words(docs, items).collect()
    assert sorted(((r.doc_id, r.n_words, r.contaminated) for r in hits), key=str) == sorted(
        [(1, 12, True), (1, 12, True), (1, 10, True), (None, 12, False), (2, 10, False)], key=str
    )
    labels = spark.createDataFrame([(1, 1), (2, 0), (None, 1)], "doc_id bigint, toxic int")
    scores = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect()
    assert sorted((r.doc_id for r in scores), key=str) == [1, 1, 1, 2, None] and all(0 <= r.score <= 1 for r in scores)
    vectors = spark.createDataFrame([(1, [1.0, 0.0], 1, "a"), (1, [1.0, 0.0], 1, "a"), (3, [0.0, 1.0], 1, "b")], "vec_id bigint, embedding array<float>, label int, keys string")
    assert sorted(map(tuple, embedding_dedup.near_duplicates(vectors).collect())) == [(1, 1, 1, True), (1, 1, 1, True), (3, 0, 3, True)]
    notice = spark.createDataFrame([(None, "Released under the MIT License"), (4, "Released under the MIT License")] * 2, "doc_id bigint, text string")
    assert sorted((r.doc_id for r in licenses.license_notices(notice).collect()), key=str) == [4, 4, None, None]
