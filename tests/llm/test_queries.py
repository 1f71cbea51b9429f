"""The operators applied to a small landing folder, against plain versions of what each returns.

All texts are made up for the test; among them are NULL, empty and repeated ones, and the tables have a column more.
"""

import hashlib
import os
import re
import zlib

import pytest
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from dimweave.llm import queries

TEN = "alpha bravo charlie delta echo foxtrot golf hotel india juliet"
NUMBERS = " ".join(f"number{i}" for i in range(60))
TEXTS = [None, "", "  ", "One", "one", TEN.upper(), f"Start {TEN} kilo {TEN[6:]} end", f"{TEN}, kilo", "short item", "a short item!",
         NUMBERS, NUMBERS + " more", NUMBERS, "CC-BY, and General  Public license. All rights reserved; cc by",
         "Mail ana@example.org or 10.0.0.1, card 4111 1111 1111 1111, call +49 (30) 1234567.", "é È " * 9, "x" * 5_000]
ITEMS = [("b", f"{TEN} kilo"), ("a", "Short item"), ("c", None), ("d", ""), ("e", "number1 number3")]
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def lowered(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("landed"))
    documents = [(i, t, "en", "web", len(t or ""), "more") for i, t in enumerate(TEXTS)]
    spark.createDataFrame(documents, "doc_id bigint, text string, lang string, source string, n_chars bigint, score string").repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(*i, "more") for i in ITEMS], "item_id string, text string, digest string").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame([(i, i % 2) for i in range(0, len(TEXTS), 2)], "doc_id bigint, toxic int").write.parquet(f"{path}/labels.parquet")
    pages = [(0, None, None), (1, "no host", ""), (2, "http://WWW.Example.com/en/a?b", "<p>x</p>"), (3, "https://a.example.com/en/", "<p>x</p>"),
             (4, "http://shop.net/es/1#x", "<p>x</p>"), (5, "http://notexample.com/", "<p>x</p>"), (7, "http://notexample.com", None), (6, "x://b.net/en/", "<p>x</p>")]
    spark.createDataFrame(pages, "page_id bigint, url string, html string").write.parquet(f"{path}/pages.parquet")
    return path


def results(df, *columns):
    rows = df.select("doc_id", *columns).collect()
    assert len(rows) == len(TEXTS)
    return {r[0]: tuple(r[1:]) for r in rows}


def test_benchmark_contamination(spark, folder):
    windows = {}
    for item, text in ITEMS:
        words = re.findall(WORD, lowered(text))
        for start in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[start:start + 10]), set()).add(item)
    expected = {}
    for doc, text in enumerate(TEXTS):
        words, hit, items = re.findall(WORD, lowered(text)), set(), set()
        for window, of in windows.items():
            for start in range(len(words) - len(window) + 1):
                if tuple(words[start:start + len(window)]) == window:
                    hit |= set(range(start, start + len(window)))
                    items |= of
        expected[doc] = (len(words), len(hit), len(items), sha256(",".join(sorted(items))), bool(hit))
    assert any(e[1] for e in expected.values())
    assert results(queries.benchmark_contamination(spark, folder), "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == expected


def test_near_duplicate_documents(spark, folder):
    prints = []
    for text in TEXTS:
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
        shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = list(range(len(prints)))
    for _ in prints:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 4) for p in prints]
    expected = {i: (f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, group))}
    assert results(queries.near_duplicate_documents(spark, folder), "fingerprint", "component_id") == expected


def test_exact_duplicate_documents(spark, folder):
    same = {}
    for doc, text in enumerate(TEXTS):
        same.setdefault(text or "", []).append(doc)
    expected = {d: (max(g), len(g), d == max(g), sha256(t)) for t, g in same.items() for d in g}
    assert results(queries.exact_duplicate_documents(spark, folder), "keep_id", "group_size", "kept", "text_sha256") == expected


def test_token_file_index(spark, folder):
    tokenizer, start, expected = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")), 0, {}
    for doc, text in enumerate(TEXTS):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected[doc] = (start, len(ids), zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids)))
        start += len(ids)
    assert results(queries.token_file_index(spark, folder), "start", "n_tokens", "ids_crc32") == expected


def test_license_notices(spark, folder):
    phrases = {("cc", "by"): "cc-by", ("general", "public", "license"): "gpl", ("all", "rights", "reserved"): "reserved"}
    expected = {}
    for doc, text in enumerate(TEXTS):
        words = re.findall(WORD, lowered(text))
        found = [(i, label) for p, label in phrases.items() for i in range(len(words)) if tuple(words[i:i + len(p)]) == p]
        places = [i for i, _ in found]
        expected[doc] = (len(words), len(found), min(places, default=None), max(places, default=None), ",".join(sorted({label for _, label in found})))
    assert expected[13][1] == 4
    assert results(queries.license_notices(spark, folder), "n_words", "n_base", "first_word", "last_word", "base_labels") == expected


def test_personal_data_spans(spark, folder):
    found = results(queries.personal_data_spans(spark, folder), "n_email", "n_ip", "n_card", "n_phone", "base_sha256")
    text = TEXTS[14]
    parts = [("email", "ana@example.org"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+49 (30) 1234567")]
    spans = ",".join(f"{kind}:{text.index(part)}:{text.index(part) + len(part)}" for kind, part in parts)
    assert found == {d: (1, 1, 1, 1, sha256(spans)) if d == 14 else (0, 0, 0, 0, sha256("")) for d in range(len(TEXTS))}


def test_url_verdicts_and_page_texts(spark, folder):
    rows = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in queries.url_verdicts(spark, folder).collect()}
    assert {p: r[:3] for p, r in rows.items()} == {
        0: ("", "", None), 1: ("", "", None), 2: ("www.example.com", "/en/a", "www.example.com/en/"), 3: ("a.example.com", "/en/", "example.com/en/"),
        4: ("shop.net", "/es/1", "net/es/"), 5: ("notexample.com", "/", "com/"), 6: ("b.net", "/en/", None), 7: ("notexample.com", "", None)}
    assert [rows[p][3] for p in (2, 3, 4, 5)] == ["allow", "block", "block", "allow"] and {r[3] for r in rows.values()} == {"allow", "block"}
    assert all(r.n_chars == len(r.text) for r in queries.page_texts(spark, folder).collect())


def test_toxicity_scores_tell_held_out_documents(spark, folder):
    found = results(queries.toxicity_scores(spark, folder), "held_out", "score", "predicted")
    for doc, (held_out, score, predicted) in found.items():
        assert held_out == (zlib.crc32(str(doc).encode()) % 5 == 0) and 0 <= score <= 1 and predicted == (score >= 0.5)


def test_pipeline_keeps_clean_documents_once(spark, folder, monkeypatch):
    # A few made-up labels teach nothing, so that stage keeps all here.
    stages = [(name, (lambda s, docs, f: docs) if name == "toxicity" else stage) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert {10, 13, 14, 15, 16} <= set(found) and not {5, 6, 7, 8, 9, 12} & set(found)
    assert "ana@" not in found[14].text and found[14].n_chars == len(found[14].text) and found[13].text == TEXTS[13]
    assert all(r.ids is not None and r.lang == "en" and r.score == "more" for r in found.values())
