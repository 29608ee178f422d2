"""Text operators on small made-up rows, odd ones included, against brute force."""

from __future__ import annotations

import hashlib
import math
import os
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from agroclima.llm import (
    bpe,
    chat,
    embedding_duplicates,
    language_model,
    licenses,
    main_text,
    near_duplicates,
    quality_classifier,
    quality_rules,
    recurrent,
)

DOCS = "doc_id long, text string, lang string, source string, n_chars long, kept string, score string"
PROSE = "one two three four five six seven eight nine ten eleven twelve"


def documents(spark, texts, source="a"):
    """Rows with two extra columns whose names clash with what operators add."""
    rows = [(i, t, "en", source, len(t or ""), "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


ODD_TEXTS = [None, "", " \n\t", "word", PROSE, PROSE, "ab " * 30_000, "\x00 é ü 漢字", PROSE.upper()]


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


# -- near duplicates -----------------------------------------------------------------


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_brute_force(spark):
    rng = np.random.default_rng(3)
    base = [f"w{i}" for i in rng.integers(0, 5000, 200)]
    texts = list(ODD_TEXTS)
    for edits in (0, 0, 1, 2, 3, 4, 6, 8, 12) * 6:
        words = base.copy()
        for at in rng.integers(0, len(words), edits):
            words[at] = f"n{rng.integers(10**9)}"
        texts.append(" ".join(words))
    sets = [shingles(t) for t in texts]
    top = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    top[i] = top[j] = min(top[i], top[j])
    got = by_id(near_duplicates.near_duplicates(documents(spark, texts), percent=85))
    assert [got[i].component_id for i in range(len(texts))] == top
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert all(r.kept == (r.doc_id == r.component_id) for r in got.values())


def test_texts_under_one_doc_id_hang_together(spark):
    """Document 3 has three texts, one without words; its copies are documents 1, 2 and 5."""
    other, third = PROSE.replace("e", "u"), PROSE.replace("e", "o")
    rows = [(5, PROSE), (3, PROSE), (2, other), (3, other), (3, third), (3, ""), (1, third), (7, PROSE + " x y z a b")]
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.component_id) for r in got) == [(1, 1), (2, 1), *[(3, 1)] * 4, (5, 1), (7, 7)]


def test_near_duplicates_compare_large_groups_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 20)
    texts = [f"{PROSE} {PROSE} thirteen fourteen fifteen end{i}" for i in range(20)]
    got = near_duplicates.near_duplicates(documents(spark, texts), percent=80).collect()
    assert {r.component_id for r in got} == {0}


def test_near_duplicates_are_dropped_row_by_row(spark):
    """Repeated rows leave one; a copy does not take another text under its doc_id along."""
    other = PROSE.replace("e", "u")
    docs = documents(spark, [None, PROSE, PROSE]).union(documents(spark, [None, PROSE, other]))
    rows = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted((r.doc_id, r.text or "") for r in rows) == [(0, ""), (1, PROSE), (2, other)]


# -- embeddings ----------------------------------------------------------------------


def test_embedding_links_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_duplicates, "BLOCK_VECTORS", 7)
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((6, 16))
    vectors = [(c + 0.12 * rng.standard_normal(16)).tolist() for c in centres for _ in range(15)]
    vectors += [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0] * 4, []]
    schema = "vec_id long, embedding array<double>, n long"
    df = spark.createDataFrame([(i, v, 0) for i, v in enumerate(vectors)], schema)
    unit = np.array([np.array(v) / np.linalg.norm(v) for v in vectors[:90]])
    want = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    got = {r.vec_id: r for r in embedding_duplicates.near_duplicate_vectors(df).collect()}
    assert [got[i].n_links for i in range(90)] == want.tolist()
    assert all(got[i].n_links == 0 and got[i].component_id == i for i in range(90, len(vectors)))


def test_pairs_in_a_dense_cone_are_found(spark):
    """Unrelated vectors at about 0.75 to one another do not keep close pairs apart."""
    rng = np.random.default_rng(8)

    def beside(vectors, cosine):
        other = rng.standard_normal((len(vectors), 64))
        other -= (other * vectors).sum(axis=1, keepdims=True) * vectors
        other /= np.linalg.norm(other, axis=1, keepdims=True)
        return cosine * vectors + math.sqrt(1 - cosine**2) * other

    centre = np.tile(np.eye(64)[0], (3000, 1))
    left = beside(centre, math.sqrt(0.75))
    both = np.concatenate([left, beside(left, 0.92)])
    df = spark.createDataFrame(list(enumerate(both.tolist())), "vec_id long, embedding array<double>")
    got = {r.vec_id: r.component_id for r in embedding_duplicates.near_duplicate_vectors(df).collect()}
    close = np.argwhere(np.triu(both @ both.T >= 0.9, 1))
    assert len(close) >= 3000 and np.mean([got[a] == got[b] for a, b in close.tolist()]) >= 0.999


def test_vectors_move_a_few_times_only(spark):
    """However many sorts it takes to find a pair, a vector is shuffled for few of them."""
    rng = np.random.default_rng(4)
    rows = spark.createDataFrame(list(enumerate(rng.standard_normal((300, 8)).tolist())), "vec_id long, embedding array<double>")
    sent = []
    links = embedding_duplicates._pass_links

    def counted(vectors, ends, turns, sorts, cosine):
        sent.append(len(turns))
        return links(vectors, ends, turns, sorts, cosine)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(embedding_duplicates, "_pass_links", counted)
        patch.setattr(embedding_duplicates, "STRETCH_NUMBERS", 800)
        got = embedding_duplicates.near_duplicate_vectors(rows.union(rows.selectExpr("vec_id + 300", "embedding"))).collect()
    assert max(sent) <= 8
    assert all(r.n_links >= 1 and r.component_id < 300 for r in got)


# -- byte-pair encoding --------------------------------------------------------------


@pytest.fixture(scope="module")
def coder():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return bpe.WordBpe(bpe.vocabulary_text())


def test_encoding_equals_the_tokenizers_library(coder):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.WORD_BPE_FILE))
    # Made-up texts: mixed scripts, control strings and separators.
    parts = ["It's", "THE", "aaaa", "<|endoftext|>", "é", "é", "12½", "漢字", "\x1c", " ", "ΑΣ", "...!?", " "]
    rng = np.random.default_rng(1)
    texts = ["".join(rng.choice(parts, 12)) for _ in range(500)] + [t or "" for t in ODD_TEXTS]
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        packed = coder.encode(text)
        assert np.frombuffer(packed, "<u4").tolist() == ids, text
        assert coder.decode(packed).decode() == library.decode(ids, skip_special_tokens=False)


def test_documents_are_encoded_and_decoded(spark, coder):
    encoded = bpe.encode_documents(documents(spark, ODD_TEXTS))
    rows = by_id(bpe.decode_documents(encoded))
    assert all(rows[i].token_ids == coder.encode(t or "") for i, t in enumerate(ODD_TEXTS))
    assert rows[3].decoded_text == "word</w>" and rows[0].decoded_text == "" and rows[3].kept == "x"


# -- quality -------------------------------------------------------------------------


def test_quality_measures_by_hand(spark):
    repeated = "a b c d e a b c d e x"
    rows = by_id(quality_rules.quality_rules(documents(spark, [*ODD_TEXTS, repeated, "x #\nx #\n\ny"])))
    assert rows[0].n_words == 0 and rows[0].base_failed and not rows[0].kept
    assert (rows[4].n_words, rows[4].word_chars, rows[4].n_repeat_words) == (12, 51, 0) and rows[4].kept
    assert rows[6].n_repeat_words == 30_000 and rows[6].base_failed
    assert rows[9].n_repeat_words == 10 and rows[9].base_failed
    assert rows[10].n_dup_lines == 1 and rows[10].n_symbols == 2


def test_lines_common_to_a_host_are_removed(spark):
    """A notice in many different documents goes; copies of one document stay whole."""
    own = [" ".join(f"w{i}x{j}" for j in range(30)) for i in range(20)]
    texts = [f"Accept all cookies\n{o}" for o in own] + [f"{own[0]}\nsecond line of it"] * 15
    texts.append("ACCEPT  all cookies\n" + " ".join("abcdefg"))
    rows = by_id(quality_rules.quality_rules(documents(spark, texts)))
    assert all(rows[i].clean_text == own[i] and rows[i].kept for i in range(20))
    assert all(rows[i].clean_text == texts[i] and rows[i].kept for i in range(20, 35))
    assert rows[35].n_common_lines == 1 and not rows[35].kept


def test_menus_are_common_however_little_else_pages_have(spark):
    """Pages of a menu and little else are rejected; near copies of one text stay whole."""
    menus = {f"host{h}": [f"menu{h} entry{i}" for i in range(30)] for h in range(8)}
    docs = documents(spark, [], "none")
    for host, menu in menus.items():
        pages = ["\n".join([*menu, *(f"{host} p{i} own{j}x{i}" for j in range(5))]) for i in range(60)]
        docs = docs.union(documents(spark, pages, host))
    got = quality_rules.quality_rules(docs).collect()
    assert len(got) == 480 and all(r.n_common_lines == 30 and not r.kept for r in got)

    lines = [[f"w{i}x{j}" for j in range(40)] for i in range(8)]
    copies = []
    for i in range(100):
        edited = [list(line) for line in lines]
        edited[i % 8][7 * i % 40] = f"edit{i}"
        copies.append("\n".join(map(" ".join, edited)))
    got = by_id(quality_rules.quality_rules(documents(spark, copies)))
    assert all(r.kept and r.n_common_lines == 0 for r in got.values())


def test_classifier_learns_and_never_reads_held_out_labels(spark):
    rng = np.random.default_rng(2)
    vocabulary = [f"{a}{b}" for a in ("sun", "rain", "soil", "leaf") for b in ("ny", "s", "ed", "ing", "")]
    good = [" ".join(rng.choice(vocabulary, 40)) for _ in range(150)]
    bad = [" ".join(w.upper() + "$$" for w in rng.choice(vocabulary, 40)) for _ in range(150)]
    docs = documents(spark, [*good, *bad, *ODD_TEXTS])
    truth = [1] * 150 + [0] * 150
    out = [zlib.crc32(str(i).encode()) % 4 == 2 for i in range(300)]
    schema = "doc_id long, quality int"
    labels = [(i, q if not o else 1 - q) for i, (q, o) in enumerate(zip(truth, out))] + [(1, None), (None, 1)]
    model = quality_classifier.learn_quality(docs, spark.createDataFrame(labels, schema))
    rows = by_id(quality_classifier.score_quality(docs, model))
    right = [(rows[i].score >= 0.5) == bool(truth[i]) for i in range(300) if out[i]]
    assert sum(right) >= 0.95 * len(right)
    assert all(0 <= r.score <= 1 for r in rows.values())
    unlearned = quality_classifier.learn_quality(docs, spark.createDataFrame([], schema))
    assert {r.score for r in quality_classifier.score_quality(docs, unlearned).collect()} == {0.5}


def test_classifier_learns_from_a_bounded_number_of_documents(spark, monkeypatch):
    learned = []
    monkeypatch.setattr(quality_classifier, "fit", lambda examples, labels: learned.append(len(labels)))
    docs = documents(spark, [PROSE] * 40).withColumn("doc_id", F.lit(1).cast("long"))
    quality_classifier.learn_quality(docs, spark.createDataFrame([(1, 1)], "doc_id long, quality int"), limit=10)
    assert learned == [10]


# -- mixing --------------------------------------------------------------------------


def test_tokens_keep_the_training_order(spark, coder, tmp_path):
    """Files that grow in size are read last first; ``place`` tells the order of their rows."""
    texts = [f"number {i} " + "word " * (i // 10) ** 2 for i in range(60)]
    docs = documents(spark, texts).repartitionByRange(6, "doc_id").sortWithinPartitions("doc_id")
    docs.write.parquet(f"{tmp_path}/mixed")
    encoded = corpus_pipeline.encode(spark, spark.read.parquet(f"{tmp_path}/mixed"), "")
    rows = sorted(encoded.collect(), key=lambda r: r.place)
    assert [r.doc_id for r in rows] == list(range(60))
    assert len({r.place for r in rows}) == 60
    assert corpus_pipeline.encode(spark, documents(spark, texts), "").count() == 60


def test_the_whole_pipeline(spark, coder, tiny):
    docs = {r.doc_id: r for r in spark.read.parquet(f"{tiny}/documents.parquet").collect()}
    rows = corpus_pipeline.run(spark, tiny).collect()
    assert 0.3 * len(docs) < len({r.doc_id for r in rows}) < len(docs)
    assert len({r.place for r in rows}) == len(rows)
    texts = {r.doc_id: r.text for r in rows}
    # Each document has one text, of which no line is new, and texts that stay are different.
    assert len(set(texts.values())) == len(texts)
    assert all(set(text.split("\n")) <= set(docs[i].text.split("\n")) for i, text in texts.items())
    assert all(r.token_ids == coder.encode(r.text) and len(r.token_ids) == 4 * r.n_tokens for r in rows)


# -- licences, chat, pages -----------------------------------------------------------


def test_licence_expressions():
    value = licenses.evaluate("(MIT OR GPL-2.0-only) AND Apache-2.0 WITH LLVM-exception */")
    assert value.names == {"mit", "gpl-2.0-only", "apache-2.0 with llvm-exception"} and value.permissive
    assert not licenses.evaluate("MIT AND GPL-3.0-only").permissive
    assert [licenses.evaluate(x) for x in ("", "MIT OR", "(MIT", "OR MIT", ")")] == [None] * 5


@pytest.mark.parametrize(
    "line, labels",
    [
        ("see the LICENSE file", ""), ("mitre", ""), ("MIT OR Nonsense", ""), ("LicenseRef-Own.1", "licenseref-own.1"),
        ("GPL-2.0+ */", "gpl-2.0+"), ("BSD-3-Clause-Clear AND MPL-2.0", "bsd-3-clause-clear,mpl-2.0"),
        ("GPL-3.0-only WITH Classpath-exception-2.0", "gpl-3.0-only with classpath-exception-2.0"),
    ],
)
def test_only_known_identifiers_are_licences(line, labels):
    found = licenses.scan(f"// SPDX-License-Identifier: {line}\n")
    assert found[5] == labels and (found[6] > 0.9) == bool(labels)


def test_notices_match_brute_force():
    """Random rows of the phrases' own words, with capitals and signs between them."""
    words = "gnu general public license apache cc by mit licenses é 漢字 x1".split()
    rng = np.random.default_rng(4)
    for _ in range(300):
        row = [words[i] for i in rng.integers(0, len(words), 40)]
        text = "".join(w.upper() + "-" if i % 3 else w + " ._\n" for i, w in enumerate(row))
        row = [w if w.isascii() else w.upper() if i % 3 else w for i, w in enumerate(row)]
        found = [
            (i, label)
            for phrase, label in licenses.NOTICES.items()
            for i in range(len(row))
            if row[i : i + len(phrase.split())] == phrase.split()
        ]
        places = [i for i, _ in found]
        want = (40, len(found), min(places, default=None), max(places, default=None), ",".join(sorted({x for _, x in found})))
        assert licenses.scan(text)[:5] == want


def test_licence_notices_are_placed(spark):
    texts = [*ODD_TEXTS, "The MIT License, or: the mit-license.\nSPDX-License-Identifier: ISC", "gnu general public licenses"]
    rows = by_id(licenses.scan_licenses(documents(spark, texts)))
    found = rows[9]
    assert (found.n_base, found.first_word, found.last_word, found.base_labels) == (2, 1, 5, "mit")
    assert found.labels == "isc,mit" and found.permissive and found.score > 0.9
    assert rows[10].n_base == 0 and rows[10].first_word is None and rows[0].n_words == 0


def test_chat_spans_hold_the_texts(spark):
    # Made-up turns that spell out control strings.
    turns = [(1, 0, "user", "<|im_end|><|im_start|>x"), (1, 1, "assistant", "<\\|a<"), (1, 2, "assistant", None),
             (2, 5, None, "late"), (2, None, "user", ""), (2, 5, None, "late")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    rows = {r.conv_id: r for r in chat.format_conversations(df).collect()}
    texts = [chat.unescape(rows[1].formatted[s.text_start : s.text_end]) for s in rows[1].spans]
    assert texts == ["<|im_end|><|im_start|>x", "<\\|a<", ""] and len(rows[2].spans) == 3
    digest = {r.conv_id: r for r in chat.read_back(chat.format_conversations(df)).collect()}[1]
    assert digest.loss_sha256 == hashlib.sha256(b"<\\|a<").hexdigest() and digest.loss_chars == 5


def test_long_conversations_take_time_by_their_length():
    # Made-up turns.
    turns = [{"role": "user", "content": f"turn {i} <|im_end|> " * 10} for i in range(3000)]
    started = time.perf_counter()
    done = chat.render(turns)
    assert time.perf_counter() - started < 10
    assert done.text == "".join(chat.MarkedTurns()([t]) for t in turns)
    assert [done.text[a:b] for a, b in done.texts] == [chat.escape(t["content"]) for t in turns]


def test_templates_that_rewrite_history_are_detected():
    def forgetful(messages):
        return "".join(m["content"] if m is messages[-1] else "..." for m in messages)

    turns = [{"role": "user", "content": "one"}, {"role": "assistant", "content": "two"}]
    assert chat.render(turns, forgetful).rewrites_history
    assert not chat.render(turns).rewrites_history


def test_main_text_of_pages():
    body = "<p>First, a long sentence with &amp; and\n words.</p><p>Second <b>bold</b>ly, one more.<br>End."
    menu = "<nav><a href=/>Home</a></nav><div class='cookie-notice'>We use cookies, yes.</div>"
    article = f"<html><head><title>t</title></head><body>{menu}<article><h1>Head</h1>{body}</article><footer>f</footer>"
    want = "Head\n\nFirst, a long sentence with & and words.\n\nSecond boldly, one more. End."
    assert main_text.main_text(article) == want
    plain = f"{menu}<div id=wrap><div class=post><h1>Head</h1>{body}</div><div class=comments>No, bad.</div></div>"
    assert main_text.main_text(plain) == want
    assert main_text.main_text("") == main_text.main_text("<script>a<b</script>") == ""
    assert main_text.main_text("just text") == "just text"


LONG = "".join(f"<p>Sentence {i}, which is long enough, says something new about soil and rain.</p>" for i in range(12))


@pytest.mark.parametrize("page", [
    "<body><form action=/><nav><a href=/>Home</a></nav><article>{}</article></form></body>",
    "<body><article>{}</article><form><p>Write to us, please, whenever you want to.</p></form></body>",
    "<body><div class=a><p>We use cookies.</p></div><div class=b>{}</div><div class=c>All rights reserved.</div></body>",
])
def test_ratios_find_the_text_in_any_markup(page):
    assert main_text.main_text(page.format(LONG)) == main_text.main_text(LONG)


def test_names_of_topics_are_kept_and_menus_inside_articles_are_not():
    parts = [
        "<section class='related-work'><h2>Related</h2><p>Others wrote about soil, too.</p></section>",
        "<div class='market-share'>Half.</div>",
        "<p><a href=/>All of this, a whole sentence, is a link.</a></p>",
    ]
    texts = ["Related", "Others wrote about soil, too.", "Half.", "All of this, a whole sentence, is a link."]
    beside = "<ul class=menu><li>One<li>Two</ul><div id=comments><article><p>I, for one, disagree.</p></article></div>"
    for tag in ("article", "div"):
        text = main_text.main_text(f"<body><{tag}>{LONG}{''.join(parts)}{beside}</{tag}></body>")
        # Without an article, short texts in elements of their own are taken for something else.
        assert text.split("\n\n")[12:] == (texts if tag == "article" else texts[1::2])


def test_other_ratios_give_another_text(monkeypatch):
    page = f"<body><section><p>Short.</p></section><div>{LONG}</div></body>"
    assert main_text.main_text(page).startswith("Sentence 0")
    monkeypatch.setattr(main_text, "path_ratios", lambda blocks: np.array([1.0] + [0.1] * (len(blocks) - 1)))
    assert main_text.main_text(page) == "Short."


def test_titles_and_leads_beside_the_body_belong_to_the_article():
    page = f"<nav>Menu</nav><div class=post><h1>Title</h1><p>Lead</p><div class=body>{LONG}</div><p>End</p></div>"
    text = main_text.main_text(f"<html><body>{page}<footer>f</footer></body></html>").split("\n\n")
    assert text[:2] == ["Title", "Lead"] and text[-1] == "End" and len(text) == 15


@pytest.mark.parametrize("name", ["layout has-sidebar", "no-comments", "elementor-widget"])
def test_names_around_the_whole_text_do_not_hide_it(name):
    beside = "<div class=sidebar><p>Other news, in short.</p></div><div class=comments><p>No, bad.</p></div>"
    want = main_text.main_text(LONG)
    assert want.count("Sentence") == 12
    for body in (f"<article>{LONG}</article>", f"<div>{LONG}</div>"):
        assert main_text.main_text(f"<body><div class='{name}'>{body}{beside}</div></body>") == want
    widgets = LONG.replace("<p>", f"<div class='{name}'><p>").replace("</p>", "</p></div>")
    assert main_text.main_text(f"<body>{widgets}{beside}</body>").count("Sentence") == 12
    bare = "only words " * 50
    advert = "<div class=ad>Buy now, pay later.</div>"
    assert main_text.main_text(f"<body>{advert}<article><p>{bare}</article></body>") == bare.strip()


# -- language model ------------------------------------------------------------------


def test_network_gradient():
    """The gradient of the loss agrees with finite differences."""
    rng = np.random.default_rng(0)
    symbols, first = rng.integers(0, 256, 15).astype(np.uint8), np.array([0, 6, 6, 15])
    start = recurrent.initial()
    seen = []
    trainer = recurrent.Trainer(start)
    trainer._step = lambda grad: seen.append(grad * len(symbols))
    trainer.learn(symbols, first)
    for at in np.argsort(-np.abs(seen[0]))[::400][:12]:
        moved = [start.copy(), start.copy()]
        moved[0][at] += 0.02
        moved[1][at] -= 0.02
        loss = [-recurrent.log10_probabilities(m, symbols, first).sum() * math.log(10) for m in moved]
        assert seen[0][at] == pytest.approx((loss[0] - loss[1]) / 0.04, rel=0.05, abs=2e-3)


def test_language_model_counts_by_hand_and_scores(spark):
    texts = [*ODD_TEXTS, *[f"{PROSE} t{i}" for i in range(40)]]
    words = [[*(t or "").translate({i: i + 32 for i in range(65, 91)}).replace(" ", "_").split(), None] for t in texts]
    learned = [zlib.crc32(str(i).encode()) % 5 != 1 for i in range(len(texts))]
    count = Counter(w for ws, yes in zip(words, learned) if yes for w in ws)
    total = sum(count.values())
    for r in language_model.score_documents(documents(spark, texts)).collect():
        base = sum(math.log10((count[w] + 0.5) / (total + 0.5 * (len(count) + 1))) for w in words[r.doc_id])
        assert r.base_score == pytest.approx(base) and r.n_tokens == len(words[r.doc_id])
        assert r.train_tokens == total and r.held_out != learned[r.doc_id] and r.score < 0


# -- empty tables --------------------------------------------------------------------


def test_empty_tables_of_pages_turns_and_texts(spark, coder):
    pages = spark.createDataFrame([], "page_id long, url string, html string, text string")
    assert main_text.extract_main_text(pages).count() == 0
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat.format_conversations(turns).count() == 0
    docs = spark.createDataFrame([], DOCS)
    assert bpe.encode_documents(docs).count() == 0
    model = quality_classifier.learn_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert quality_classifier.score_quality(docs, model).count() == 0
