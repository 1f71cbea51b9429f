"""Corpus operators against plain versions of themselves, on small made-up rows with odd ones among them."""

import os
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dimweave.llm import (
    decontaminate,
    embedding_dedup,
    html_text,
    license_scan,
    personal_data,
    sentencepiece_stream,
    simhash,
    token_files,
    toxicity,
    url_filter,
)
from dimweave.llm.components import connected_components

PLAIN = "one two three four five six seven eight nine ten eleven twelve"
TEXTS = [None, "", " \n ", PLAIN, PLAIN, PLAIN.upper() + "!", PLAIN + " thirteen", "ä ö ü " * 40, "x" * 30_000, "a b c"]
#: A column of every result's name, which the operators must cope with.
CLASHES = "contamination string, fingerprint string, score string, row string, ids string, notices string, spans string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i if i != 4 else None, t, *["kept"] * 7) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows + rows[3:4], f"doc_id bigint, text string, {CLASHES}").repartition(3)


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def by_id(rows):
    return {r["doc_id"]: r for r in rows.collect()}


def test_decontamination_finds_windows_and_short_items_and_cuts_them(spark, docs):
    items = spark.createDataFrame([(1, PLAIN[4:]), (2, "B, c"), (None, "ü"), (3, None), (4, "")], "item_id bigint, text string")
    found = by_id(decontaminate.find_contamination(docs, items))
    spans = {i: [(s.start, s.end) for s in r.contamination.spans] for i, r in found.items()}
    assert spans[3] == spans[5] == spans[6] == [(1, 12)] and spans[9] == [(1, 3)] and spans[0] == spans[1] == []
    assert found[3].contamination["items"] == ["1"] and found[7].contamination["items"] == []
    assert len(spans[7]) == 40
    kept = decontaminate.decontaminate(docs, items)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {0, 1, 2, 8}
    cut = by_id(decontaminate.decontaminate(docs, items, remove="spans"))
    assert cut[3].text == "one " and cut[6].text == "one  thirteen" and cut[0].text is None
    assert decontaminate.decontaminate(docs, items.limit(0)).count() == docs.count()


def test_decontamination_in_blocks_gives_the_same(spark, docs, monkeypatch):
    items = spark.createDataFrame([(1, PLAIN), (2, "b c")], "item_id bigint, text string")
    whole = sorted(map(str, decontaminate.find_contamination(docs, items).select("doc_id", "contamination").collect()))
    monkeypatch.setattr(decontaminate, "INDEX_BYTES", 100)
    parts = decontaminate.find_contamination(docs, items).select("doc_id", "contamination").collect()
    assert sorted(map(str, parts)) == whole


def test_simhash_links_exactly_the_close_fingerprints(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE_ROWS", 8)  # so that shared keys are cut into tiles
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 2**62, 40)
    prints = {int(c) ^ sum(1 << int(b) for b in rng.choice(62, n, replace=False)) for c in centres for n in (0, 2, 3, 4, 5, 7)}
    prints |= {int(centres[0]) ^ (1 << a) ^ (1 << b) for a, b in combinations(range(12), 2)}
    rows = spark.createDataFrame([(p,) for p in prints], "fingerprint bigint")
    found = {r.node: r.component for r in connected_components(simhash.close_links(rows, 4)).collect()}
    group = {p: p for p in prints}
    for _ in range(6):
        for a, b in combinations(sorted(prints), 2):
            if (a ^ b).bit_count() <= 4:
                group[a] = group[b] = min(group[a], group[b])
    assert {p: found.get(p, p) for p in prints} == group


def test_fingerprints_count_repeated_shingles():
    text = "A b c d A b c d e"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]), 42) for i in range(len(words) - 3)]
    bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text.encode(), 4) % 2**64 == bits
    assert simhash.fingerprint(b" \t", 4) == 0


def test_one_document_of_each_group_stays_with_all_its_columns(docs):
    groups = simhash.near_duplicates(docs)
    assert groups.count() == docs.count()
    assert {r.component_id for r in groups.collect() if r.doc_id in (0, 1, 2)} == {0}
    kept = simhash.keep_one_of_each(docs)
    ids = [r.doc_id for r in kept.collect()]
    assert kept.columns == docs.columns and len(ids) == len(set(ids)) and {0, 3, 7, 8, 9} <= set(ids) and None not in ids
    assert simhash.keep_one_of_each(docs.limit(0)).count() == 0


def test_long_chains_of_links_become_one_component(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, 7), (5, 3), (3, 5), (3, 4)]
    found = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert {r.node: r.component for r in found} == {**dict.fromkeys(range(101, 161), 100), 4: 3, 5: 3}


def test_personal_data_is_found_where_the_plain_patterns_find_it(spark):
    # All addresses and numbers are made up for this test.
    texts = [None, "", "a.b@c.de..x@y.zz a@b_c@d.e.f. q@r 1.2.3.4.5 300.1.1.1 ü 010.0.0.255",
             "card 4111 1111 1111 1111 and 4111-1111-1111-1112, 12345678901234567890123 +49 (30) 123-4567 +1 2",
             "IBAN DE89 3704 0044 0532 0130 00, ssn 123-45-6789 but 123-45-6789", "7" * 20_000, "w" * 20_000 + "@a.b"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = by_id(personal_data.find_personal_data(rows))
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}
    for i, text in enumerate(texts[:5]):
        for kind, pattern in plain.items():
            expected = [m.span() for m in re.finditer(pattern, text or "") if kind == "email" or sum(map(str.isdigit, m[0])) > 8]
            assert [(s.start, s.end) for s in found[i].personal_data if s.kind == kind] == expected
    assert [s.kind for s in found[3].personal_data] == ["card", "phone"]
    assert [s.kind for s in found[4].personal_data][0] == "iban"
    assert [(s.start, s.end) for s in found[2].personal_data if s.kind == "ip"] == [(34, 41), (56, 67)]
    masked = by_id(personal_data.mask_personal_data(rows))
    assert masked[3].text.startswith("card <card> and 4111-") and masked[0].text is None and masked[6].text == "<email>"


def test_sentencepiece_ids_equal_the_library_and_decode_back(docs):
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    rows = sentencepiece_stream.decode(sentencepiece_stream.encode(docs, model), model).collect()
    assert len(rows) == docs.count()
    for row in rows:
        assert row.ids == library.encode(row.text or "") and row.decoded == (row.text or "")
    encoder = sentencepiece_stream.StreamingEncoder(model)
    texts = ["  a   b\n\t\0é日😀", " " * 500, "theinging" * 300, "".join(map(chr, range(32, 900))), "", "\n", "a\n\nb"]
    assert encoder.encode(pa.array(texts)).to_pylist() == [library.encode(text) for text in texts]


def test_token_files_hold_every_document_in_order(spark, docs, tmp_path):
    with open(tokenizer_file("byte_bpe_50k.json")) as file:
        definition = file.read()
    parts = token_files.write_token_files(docs, definition, f"file://{tmp_path}", end_id=2, length=16)
    library, start = Tokenizer.from_str(definition), 0
    places = sorted(token_files.read_documents(parts).collect(), key=lambda r: r.start)
    texts = sorted((r.doc_id is not None, r.doc_id or 0, r.text or "") for r in docs.collect())
    for place, (known, doc_id, text) in zip(places, texts, strict=True):
        ids = library.encode(text, add_special_tokens=False).ids + [2]
        assert (place.doc_id, place.start, place.n_tokens) == (doc_id if known else None, start, len(ids))
        assert place.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    ids, mask = token_files.TokenFile(parts.first().path).sequence(0)
    assert len(ids) == len(mask) == 16
    assert token_files.read_documents(token_files.write_token_files(docs.limit(0), definition, f"file://{tmp_path}/n", 2)).count() == 0


def test_pieces_encoded_together_have_the_ids_of_whole_texts():
    with open(tokenizer_file("byte_bpe_50k.json")) as file:
        definition = file.read()
    plain, pieces, rng = Tokenizer.from_str(definition), token_files.PieceTokenizer(definition), np.random.default_rng(3)
    signs = [" ", " ", " ", "\n", "\t", "\u3000", "\u00a0", "\x1c", "\x85", "a", "The", "'s", "12", "é", "Ġ", "확", "...", "<|endoftext|>"]
    texts = ["".join(rng.choice(signs, rng.integers(0, 12))) for _ in range(20_000)]
    ids, bounds = pieces.encode(pa.array(texts))
    for text, start, end in zip(texts, bounds, bounds[1:]):
        assert ids[start:end].tolist() == plain.encode(text, add_special_tokens=False).ids, repr(text)


def test_license_notices_exact_and_misspelled(spark):
    texts = [None, "CC-BY, all rights reserved. Cc by", "x Lisensed under the Apache Licence, Version 2.0", "accc by mit",
             "Small rights reserved", "Al rights reserved"]
    rows = license_scan.find_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    found = by_id(license_scan.summary(rows))
    assert (found[1].n_base, found[1].first_word, found[1].last_word, found[1].base_labels) == (3, 0, 5, "cc-by,reserved")
    assert (found[2].n_base, found[2].labels) == (0, "apache-2.0") and 0.9 < found[2].score < 1
    assert (found[0].n_words, found[0].labels, found[3].n_base, found[3].score) == (0, "", 0, 0.0)
    assert (found[4].labels, found[5].labels, found[5].n_base) == ("", "reserved", 0)


def test_main_text_leaves_out_the_parts_around_the_article():
    page = """<!DOCTYPE html><head><title>t</title><style>p{}</style><script>var a="</p><p>no";</script></head><body>
      <header><a href=/>Home</a></header><nav><ul><li><a href='/a'>A</a><li><a href='/b'>B</a></ul></nav>
      <div class="ad-banner">Buy this now</div><article><h1>A &amp; B</h1><p>First <b>pa</b>rt<br>goes on,
      with words enough to be read.<p>Short.<!-- <p>no --><div id="comments"><p>I was first to comment here!</div></article>
      <aside>More</aside><footer>&copy; us</footer>"""
    assert html_text.main_text(page, html_text.trained_tree()) == \
        "A & B First part goes on, with words enough to be read. Short."
    for broken in ("", "<", "<p", "<a b='", "<!--", "</p></p>", "<script>" * 9):
        assert html_text.main_text(broken, html_text.trained_tree()) == ""


def test_main_text_keeps_articles_and_long_texts_in_parts_with_side_names():
    tree, menu = html_text.trained_tree(), "<nav><a href=/a>Home</a></nav>"
    article = "<h2 id='search'>Search</h2><p>A first paragraph of the article, with a few words.</p>"
    text = "Search A first paragraph of the article, with a few words."
    for page in (f"<div class='has-sidebar'><article>{article}</article></div>",
                 f"<div class='elementor-widget-container'><main>{article}</main></div>",
                 f"<div class='widget'><article>{article}</article></div>",
                 f"<form id=page><div id=sidebar><main>{article}</main></div></form>",
                 f"<article><section id='related-work' data-id='comments'>{article}</section></article>"):
        assert html_text.main_text(menu + page, tree) == text
    long = " ".join(["word"] * 120)
    assert html_text.main_text(f"{menu}<div class='widget'><p>{long}</p><p>Sign up now</p></div>", tree) == long
    assert html_text.main_text(f"{menu}<div class='widget'><p><a href=/b>{long}</a></p></div>", tree) == ""
    comment = "<div id=comments><article class='comment-body'><p>I was first to comment here!</p></article></div>"
    assert html_text.main_text(f"<main>{article}{comment}</main>", tree) == text


def test_main_text_leaves_out_long_comments_footers_notices_and_teasers():
    tree, long = html_text.trained_tree(), " ".join(["word"] * 110)
    first = "A first paragraph of the article, which goes on for as many words as most paragraphs of ordinary pages do, and then ends here."
    second = "And a second one after it, which is about as long as the first and says a little more about the same thing, as they do."
    article, text = f"<p>{first}</p><p>{second}</p>", f"{first} {second}"
    for part in (f"<div class='commentlist'><p>{long}</p></div>", f"<div class='user-comments'><article><p>{long}</p></article></div>",
                 f"<ol id='comment-list'><li id='comment-12'>{long}</ol>", f"<footer><p>{long}</p></footer>", f"<div class='site-footer'>{long}</div>",
                 f"<div class='cookie-notice'><p>{long}</p></div>", f"<div class='ad-slot'>{long}</div>", f"<aside>{long}</aside>",
                 "<a href=/next><div>Read next: ten things that you did not know about this</div><p>And more of the same for you here</p></a>",
                 "<form><p>Your name and what you want to tell us</p><label>Mail</label><input></form>"):
        for page in (f"<main>{article}</main>{part}", f"<main>{article}{part}</main>", f"<div>{article}</div>{part}"):
            assert html_text.main_text(page, tree) == text, page
    assert html_text.main_text(f"<body><form id=aspnet method=post><input type=hidden><div>{article}</div></form>", tree) == text
    for wrapper in ("has-comments", "no-ads", "content-sidebar-wrap", "post comments-open"):
        assert html_text.main_text(f"<div class='{wrapper}'>{article}</div>", tree) == text, wrapper
    assert html_text.main_text(f"<p><a name=top>{article}", tree) == text


def test_texts_of_a_table_of_pages(spark):
    pages = [(1, None, "old"), (2, "", "old"), (3, "<p>" + "An ordinary sentence of a page. " * 5, "old")] * 2
    table = spark.createDataFrame(pages, "page_id int, html string, text string").repartition(2)
    found = html_text.extract_text(table)
    assert found.columns == ["page_id", "text"]
    assert sorted(map(tuple, found.collect())) == [(1, "")] * 2 + [(2, "")] * 2 + [(3, ("An ordinary sentence of a page. " * 5).strip())] * 2
    assert html_text.extract_text(table.limit(0)).count() == 0


def test_urls_without_a_rule_are_judged_by_what_they_look_like(spark):
    rows = [(i, f"http://{h}.{t}/{p}/{i}") for i in range(240) for h, t, p in
            [("good-news", "com" if i % 3 else "org", "story"), ("cheap-pills", "net" if i % 3 else "org", "win")]]
    rules = [url_filter.Rule("allow", "com"), url_filter.Rule("block", "net"), url_filter.Rule("block", "bad.com", "/x")]
    pages = spark.createDataFrame(rows + [(-1, None), (-2, "no url"), (-3, "HTTP://A.BAD.com/x?y"), (-4, "a://com")], "doc_id int, url string")
    found = url_filter.judge(pages, rules).collect()
    free = [r for r in found if r.host.endswith(".org")]
    assert np.mean([(r.verdict == "allow") == r.host.startswith("good") for r in free]) > 0.95
    odd = {r.doc_id: (r.host, r.path, r.rule) for r in found if r.doc_id < 0}
    assert odd == {-1: ("", "", None), -2: ("", "", None), -3: ("a.bad.com", "/x", "bad.com/x"), -4: ("com", "", None)}


@pytest.mark.parametrize("common", [0, 1000, url_filter.COMMON])
def test_url_scores_are_those_of_exact_counts(spark, monkeypatch, common):
    monkeypatch.setattr(url_filter, "COMMON", common)
    # The URLs are made up: random letters, so that there are many different runs.
    rng = np.random.default_rng(7)
    urls = ["".join(map(chr, rng.integers(97, 123, 40))) + "é/" * (i % 2) for i in range(1500)]
    labelled = [(u, i % 3 == 0) for i, u in enumerate(urls[:1400])]
    model = url_filter.fit(spark.createDataFrame(labelled, "url string, accepted boolean"))
    asked = spark.createDataFrame([(u,) for u in [*urls[1300:], urls[0], urls[0], "", None]], "url string")
    found = url_filter.score(asked, model).collect()
    seen = {True: Counter(), False: Counter()}
    padded = {u: [None] * 5 + list(u.encode()) for u in urls}
    for url, accepted in labelled:
        if (xxhash.xxh64_intdigest(url.encode(), 42) + 2**63) % 2**64 % 5 != 2**63 % 5:  # not kept for calibration
            for i in range(5, len(padded[url])):
                for order in range(6):
                    context = tuple(padded[url][i - order:i])
                    seen[accepted].update([context, (context, padded[url][i])])

    def chance(counts, text, i):
        value = 1 / 256
        for order in range(6):
            context = tuple(text[i - order:i])
            value = (counts[context, text[i]] + 2 * value) / (counts[context] + 2)
        return value

    assert len(found) == 204
    for row in found:
        text = padded.get(row.url, [])
        logs = [np.log(chance(seen[True], text, i) / chance(seen[False], text, i)) for i in range(5, len(text))]
        assert row.url_score == pytest.approx(np.mean(logs) if logs else 0, abs=1e-8)


def test_toxicity_separates_held_out_documents(spark):
    # The insult "zorgling" is made up, so that only the labels can teach it.
    rng = np.random.default_rng(5)
    vocabulary = [f"{a}{b}" for a in "bdfgklmnprst" for b in ("ano", "eri", "ilu", "oma", "ute")]
    rows = []
    for i in range(600):
        words = list(rng.choice(vocabulary, 30))
        if i % 4 == 0:
            words[int(rng.integers(30))] = words[int(rng.integers(30))] = "zorgling"
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = toxicity.fit(docs.drop("toxic"), docs.where("doc_id < 450"))
    scored = toxicity.score(docs.where("doc_id >= 450"), model).collect()
    assert np.mean([(r.score >= 0.5) == bool(r.toxic) for r in scored]) > 0.95
    empty = toxicity.fit(docs, docs.limit(0))
    assert toxicity.drop_toxic(docs, empty).count() == 600


def test_blocks_of_vectors_keep_their_size_and_meet_once(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "RANGE_BLOCKS", 60)
    blocks, met = 150, Counter()
    for part in embedding_dedup.tiles(spark.range(600).withColumnRenamed("id", "node"), blocks):
        rows = part.groupBy("tile").agg(F.collect_set("block").alias("met"), F.count("*").alias("n"),
                                        F.countDistinct("node").alias("nodes")).collect()
        assert sum(r.n for r in rows) <= 600 * 60 and all(r.n == r.nodes <= 40 for r in rows)
        met.update(frozenset(r.met) for r in rows if len(r.met) == 2)
    used = {b for pair in met for b in pair}
    assert len(used) > 128 and met == Counter(map(frozenset, combinations(used, 2)))


@pytest.mark.parametrize(("rows_of_block", "blocks_of_range"), [(40, 64), (9, 4), (1, 50)])
def test_vectors_link_as_all_pairs_do(spark, monkeypatch, rows_of_block, blocks_of_range):
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", rows_of_block)
    monkeypatch.setattr(embedding_dedup, "RANGE_BLOCKS", blocks_of_range)
    rng = np.random.default_rng(1)
    base = rng.normal(size=(60, 8))
    vectors = [list(map(float, v)) for v in np.vstack([base, base[:30] + rng.normal(size=(30, 8)) * 0.15, base[:5] * 3, base[:9]])]
    odd = [None, [], [0.0] * 8, [float("nan")] * 8, [1.0, None], [float("inf"), 1.0]]
    rows = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id bigint, embedding array<double>")
    found = {r.vec_id: r for r in embedding_dedup.near_duplicate_vectors(rows).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.95
    group = np.arange(len(unit))
    for _ in range(20):
        group = np.array([group[row].min() for row in close])
    for i in range(len(unit)):
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (close[i].sum() - 1, group[i], group[i] == i)
    assert all((found[i].n_links, found[i].component_id) == (0, i) for i in range(len(unit), len(rows.collect())))
    assert embedding_dedup.near_duplicate_vectors(rows.limit(0)).count() == 0
