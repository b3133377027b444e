"""Repeated passages, infilling and source divergence against plain re-statements, on rows made up for these tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest

from fxrates.llm import divergence, infilling, language_model, substring_dedup

COLUMNS = "doc_id bigint, text string, lang string, source string, window string, repeated string, term string"


def frame(spark, rows):
    """Rows of (doc_id, text, lang, source) with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(*r, "x", None, "y") for r in rows], COLUMNS)


def passages(seed, n=60):
    """Texts that share passages of 5 to 40 words, copies, nulls, odd white space and one very long text."""
    rng = random.Random(seed)
    word = lambda: rng.choice(["the", "The", "été", "x.", "日本", "a b"]) if rng.random() < 0.3 else f"w{rng.randrange(500)}"
    shared = [[word() for _ in range(rng.choice([5, 12, 13, 14, 25, 26, 40]))] for _ in range(12)]
    texts = [None, "", " \n\t", "one"]
    for _ in range(n):
        parts = [rng.choice(shared) if rng.random() < 0.5 else [word() for _ in range(rng.randrange(1, 30))] for _ in range(rng.randrange(1, 6))]
        texts.append(rng.choice(["", " "]) + "".join(w + rng.choice([" ", "  ", "\n", "\x0b"]) for p in parts for w in p))
    texts += [texts[5], texts[6], " ".join(shared[3] * 400)]
    ids = [*range(len(texts))]
    rng.shuffle(ids)
    return list(zip(ids, texts)) + [(ids[7], texts[9]), (None, texts[8]), (None, texts[8])]


def without_repeats(rows, window):
    split = lambda t: re.findall(r"[^\x20\x09-\x0D]+", t or "")
    first = {}
    for i, t in rows:
        words = split(t)
        for p in range(len(words) - window + 1):
            key = tuple(words[p : p + window])
            if i is not None:
                first[key] = min(first.get(key, i), i)
    out = []
    for i, t in rows:
        words, gone = split(t), set()
        for p in range(len(words) - window + 1):
            if i is not None and first[tuple(words[p : p + window])] < i:
                gone.update(range(p, p + window))
        out.append((i, len(words), len(gone), " ".join(w for p, w in enumerate(words) if p not in gone)))
    return sorted(out, key=str)


@pytest.mark.parametrize("window", [4, 13, 26])
def test_repeated_windows_are_removed(spark, monkeypatch, window):
    monkeypatch.setattr(substring_dedup, "COMMON_SHARE", 0)
    rows = passages(window)
    found = substring_dedup.remove_repeated_windows(frame(spark, [(*r, "en", "s") for r in rows]), window).collect()
    want = without_repeats(rows, window)
    assert sorted(map(tuple, found), key=str) == want and sum(r[2] for r in want) > 100
    assert substring_dedup.remove_repeated_windows(frame(spark, []), window).count() == 0


def test_a_window_common_to_many_documents_is_spread(spark):
    common = " ".join(f"c{i}" for i in range(13))
    rows = [(i, f"own{i} {common}") for i in range(1500)]
    found = substring_dedup.remove_repeated_windows(frame(spark, [(*r, "en", "s") for r in rows])).collect()
    assert Counter((r.n_words, r.n_removed) for r in found) == {(14, 0): 1, (14, 13): 1499}


def test_levels_double():
    assert substring_dedup.levels(13) == [7, 13] and substring_dedup.levels(50) == [7, 13, 25, 50] and substring_dedup.levels(4) == [4]


def infilled(i, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if i is None else i}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    n = len(text)
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return (i, n, "plain", None, None, text)
    if h[3] % 100 < 20:
        return (i, n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}")
    return (i, n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}")


def test_infilling_cuts_code_points_and_is_reversible(spark):
    rng = random.Random(3)
    letters = ["a", "é", "日", "😀", "\n", "<", "P", "S", "M", ">", "́"]
    rows = [(None, "no id"), (0, None), (1, ""), (2, "a <M> inside"), (3, "😀"), (3, "é"), (4, "ab" * 200_000 + "é" * 100_000)]
    rows += [(i, "".join(rng.choices(letters, k=rng.randrange(60)))) for i in range(5, 400)]
    found = infilling.restored_text(infilling.infilling_examples(frame(spark, [(*r, "en", "s") for r in rows]))).collect()
    assert sorted((tuple(r)[:6] for r in found), key=str) == sorted((infilled(*r) for r in rows), key=str)
    assert sorted(((r.doc_id, r.restored) for r in found), key=str) == sorted(((i, t or "") for i, t in rows), key=str)
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    assert infilling.infilling_examples(frame(spark, [])).count() == 0


def diverging(rows, min_docs):
    groups = {(lang or "", source or "") for _, _, lang, source in rows}
    counts, held = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        counts[lang or "", source or ""].update(terms)
        held[lang or ""].update(set(terms))
    out = []
    for lang, source in groups:
        kept = [t for t, d in held[lang].items() if d >= min_docs]
        peers = [s for g, s in groups if g == lang]
        tally = {s: counts[lang, s] for s in peers}
        whole = sum(tally.values(), Counter())
        share = lambda c: {t: 1 + 10**9 * (c[t] + 2) // (sum(c[x] for x in kept) + 2 * len(kept)) for t in kept}
        p, q = share(tally[source]), share(whole)
        f = lambda a, b: (a - b) ** 2 // (a + b)
        pairs = [(sum(f(p[t], r[t]) for t in kept), s) for s in peers if s != source for r in [share(tally[s])]]
        terms = [(f(p[t], q[t]), t) for t in kept if tally[source][t] and p[t] > q[t]]
        for part, found, top in (("pair", pairs, None), ("term", terms, 10)):
            ordered = sorted(found, key=lambda x: (-x[0], x[1].encode()))[:top]
            out += [(lang, source, part, item, value, rank) for rank, (value, item) in enumerate(ordered, 1)]
    return sorted(out)


@pytest.mark.parametrize("bits", [64, 6])
def test_divergence_is_exact_even_where_digests_collide(spark, monkeypatch, bits):
    monkeypatch.setattr(divergence, "BLOCK_ROWS", 50)
    monkeypatch.setattr(divergence, "CELLS", 16)
    rng = random.Random(bits)
    terms = [f"{a}{b}" for a in ("wort", "Mot", "été", "日本", "z") for b in "abcdefghij"]
    rows = [(1, None, "en", "a"), (1, "12 34", "en", "b"), (None, "wort", None, None), (2, "", "xx", "a"), (2, "", "xx", "b"), (3, "Mota " * 50_000, "en", "a")]
    for i in range(300):
        source = rng.choice(["a", "b", "c", None])
        lean = rng.sample(terms, 8) if source == "a" else terms
        rows.append((i, "-".join(rng.choices(lean, k=rng.randrange(30))), rng.choice(["en", "de", "de", None]), source))
    found = divergence.source_divergence(frame(spark, rows), min_docs=3, digest_bits=bits)
    assert sorted(map(tuple, found.collect())) == diverging(rows, 3)
    assert divergence.source_divergence(frame(spark, [])).count() == 0


def test_single_word_scores_are_exact_over_many_ranges(spark, monkeypatch):
    monkeypatch.setattr(language_model, "WORDS_PER_RANGE", 50)
    rows = [(n, t, n % 3 > 0) for n, (_, t) in enumerate(passages(11))]
    split = lambda t: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t or "")) + [None]
    counts = Counter(w for _, t, training in rows if training for w in split(t))
    total, distinct = sum(counts.values()), len(counts)
    found = language_model.score_texts(spark.createDataFrame(rows, "doc_id bigint, text string, training boolean"))
    found = {r.doc_id: r for r in found.collect()}
    assert len(found) == len(rows)
    for n, text, _ in rows:
        words, r = split(text), found[n]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in words)
        assert math.isclose(r.base_score, base, rel_tol=1e-9)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
