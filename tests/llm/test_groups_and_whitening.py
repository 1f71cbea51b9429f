"""Exact duplicates, spelling variants and whitening against plain versions, on small made-up rows with odd ones among them."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from dimweave.llm import exact_dedup, spelling_variants, whitening
from dimweave.llm.eigen_slices import leading_eigenpairs


@pytest.mark.parametrize("digest", [exact_dedup.sha256, lambda t: F.substring(exact_dedup.sha256(t), 1, 1)])
@pytest.mark.parametrize("share", [exact_dedup.HOT_SHARE, 8])
def test_equal_texts_form_groups_even_where_digests_collide(spark, monkeypatch, digest, share):
    monkeypatch.setattr(exact_dedup, "HOT_SHARE", share)
    texts = [None, "", " ", "a", "A", "a\n", "é", "é", "x" * 50_000, "x" * 49_999 + "y", *["hot"] * 60, *"abcdefghij"]
    rows = [(i if i % 29 else None, t, "kept") for i, t in enumerate(texts)]
    rows += rows[3:5]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, digest string").repartition(7)
    groups = Counter(t or "" for _, t, _ in rows)
    largest = {t: max((i for i, u, _ in rows if (u or "") == t and i is not None), default=None) for t in groups}
    want = Counter((i, largest[t or ""], groups[t or ""], i == largest[t or ""]) for i, t, _ in rows)
    found = exact_dedup.exact_duplicates(docs, digest=digest)
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.kept) for r in found.collect()) == want
    if digest is exact_dedup.sha256:
        assert {r.digest for r in found.where("doc_id = 3").collect()} == {hashlib.sha256(b"a").hexdigest()}
    assert exact_dedup.exact_duplicates(docs.limit(0), digest=digest).count() == 0


def one_edit(a, b):
    if not a or not b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def grouped(words, ratio):
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= ratio * words[w] else None
    def root(w):
        return root(form[w]) if form[w] else w
    return {(w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


@pytest.mark.parametrize("blocks", [spelling_variants.PASS_BLOCKS, 7])
def test_variants_are_those_that_comparing_all_words_gives(spark, monkeypatch, blocks):
    monkeypatch.setattr(spelling_variants, "PASS_BLOCKS", blocks)  # so that filters are tried in several passes
    monkeypatch.setattr(spelling_variants, "CHUNK", 64)
    rng = random.Random(3)
    words = {"".join(rng.choices("abé", k=rng.choice([1, 2, 6, 7, 8]))): 10 ** rng.randrange(5) for _ in range(500)}
    long = "ab" * 600
    words |= {long: 5000, long + "b": 50, long[1:]: 5, "lettter": 1, "letter": 10, "letters": 100, "lettÿrs": 100, "": 3}
    table = spark.createDataFrame(list(words.items()), "word string, n bigint").repartition(3)
    found = spelling_variants.spelling_variants(table)
    assert {tuple(r) for r in found.collect()} == grouped(words, 10) and found.count() == len(words)
    assert spelling_variants.spelling_variants(table.limit(0)).count() == 0
    with pytest.raises(ValueError, match="exceed 1"):
        spelling_variants.spelling_variants(table, ratio=1)


def test_words_are_whole_runs_of_letters(spark):
    texts = [None, "", "Straßen-ÄRZTE Zeitung2 Zeitung", "kurz " * 9, "z" * 40_000, "Zeitung zeitung"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, word string")
    words = spelling_variants.words_of(docs)
    assert words.columns == ["doc_id", "word"]
    assert {(r.word, r.n) for r in spelling_variants.vocabulary(words).collect()} == {("zeitung", 4)}
    assert spelling_variants.vocabulary(words, least_count=1).count() == 3


def vectors(seed=5, n=400, width=12):
    rng = np.random.default_rng(seed)
    rows = (rng.normal(size=(n, width)) * np.linspace(2, 0.1, width) + 3).round(3).tolist()
    odd = [None, [], [None, 1.0], [float("nan")] * width, [float("inf")] * width, [0.0] * width, [-0.0] * width, rows[0][:5]]
    return [(i, v, "kept") for i, v in enumerate(rows + rows[:30] + odd)]


def test_whitened_vectors_have_unit_covariance_and_follow_the_components(spark):
    rows = vectors()
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, whitened string").repartition(5)
    found = {(r.vec_id, r.component): r for r in whitening.whiten(table).collect()}
    good = {i: v + [0.0] * (12 - len(v)) for i, v, _ in rows if v is not None and all(c is not None and np.isfinite(c) for c in v)}
    x = {i: tuple(int(np.floor(256 * c)) for c in v) for i, v in good.items()}
    fit = np.array(sorted(set(x.values())), float)
    n, sums = len(fit), [int(s) for s in fit.sum(axis=0)]
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    assert set(found) == {(i, c) for i in x for c in range(1, 5)}
    for c in range(4):
        want = np.array([(np.array(v) - fit.mean(axis=0)) @ axes[:, c] / values[c] ** 0.5 for v in x.values()])
        got = np.array([found[i, c + 1].whitened for i in x])
        assert min(np.abs(got - want).max(), np.abs(got + want).max()) < 1e-9
        assert found[0, c + 1].explained == pytest.approx(values[c] / values.sum(), rel=1e-9)
    assert all(found[i, 1].deviation == sum((n * a - s) ** 2 for a, s in zip(v, sums)) and found[i, 1].n == n for i, v in x.items())
    assert found[0, 1].identity_error < 1e-9


def test_tables_without_variance_or_rows_give_no_components(spark):
    equal = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id int, embedding array<float>")
    assert whitening.whiten(equal).count() == whitening.whiten(equal.limit(0)).count() == 0


def test_very_large_entries_whiten_too(spark):
    rows = [(i, [v * 1e9 for v in r]) for i, r in enumerate([[1.0, 2.0], [3.0, 1.0], [-2.0, 5.0], [0.5, 0.25]])]
    found = whitening.whiten(spark.createDataFrame(rows, "vec_id int, embedding array<double>")).collect()
    assert len(found) == 8 and found[0].identity_error < 1e-9


@pytest.mark.parametrize("values", [[5, 5, 5, 1, 0], [1, 1 - 1e-9, 1 - 2e-9, 0.5] + [0] * 20, [3], [9, 4, 1, 1, 1]])
def test_slices_find_equal_and_close_eigenvalues(values):
    turn = np.linalg.qr(np.random.default_rng(2).normal(size=(len(values), len(values))))[0]
    matrix = turn @ np.diag(np.array(values, float)) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = leading_eigenpairs(matrix, 4)
    assert np.allclose(found, [v for v in sorted(values, reverse=True)[:4] if v > 0], atol=1e-12)
    assert np.allclose(vectors @ vectors.T, np.eye(len(found))) and np.allclose(matrix @ vectors.T, vectors.T * found, atol=1e-11)
