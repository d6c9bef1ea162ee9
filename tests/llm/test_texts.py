"""Packing, language, personal data, page text, benchmark items and quotations."""

import itertools
import os
import random
import re
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from cityblotter.llm import decontamination, html_text, language_id, packing, pii, quotations


def test_packing_keeps_every_token(spark):
    from tokenizers import Tokenizer

    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    reference.encode_special_tokens = True
    texts = ["Hello  world.\n\nIt's 12 o'clock", "", None, " x ", "<|endoftext|> é\t\t", "long text " * 900] + ["abc de. " * n for n in range(1, 60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    packed = packing.pack_pieces(packing.token_pieces(docs, with_ids=True), group_pieces=40)
    wanted = {i: [*reference.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(texts)}
    rows = packed.collect()
    for r in rows:
        own = wanted[r.doc_id][r.start : r.start + r.length]
        assert r.ids == own and r.ids_crc32 == zlib.crc32(np.array(own, "<u4").tobytes())
        assert len(wanted[r.doc_id]) > 1024 or r.length == len(wanted[r.doc_id])
    sequences = {r.sequence_id: r.ids for r in packing.packed_sequences(packed).collect()}
    assert all(sequences[r.sequence_id][r.offset : r.offset + r.length] == r.ids for r in rows)
    assert sum(map(len, sequences.values())) == sum(map(len, wanted.values()))
    assert max(map(len, sequences.values())) <= 1024
    assert packing.pack_pieces(packing.token_pieces(docs.limit(0))).count() == 0


def test_best_fit_takes_the_tightest_sequence():
    sequence, offset = packing.best_fit_decreasing(np.array([6, 5, 4, 3, 1]), 10)
    assert sequence.tolist() == [0, 1, 0, 1, 1] and offset.tolist() == [0, 0, 6, 5, 8]


def test_language_of_held_out_texts(spark):
    # Invented texts in two made-up languages.
    random_ = np.random.default_rng(2)
    make = lambda parts: " ".join("".join(random_.choice(parts, 3)) for _ in range(30))
    parts = {"aa": ["ti", "on", "the", "er", "ing"], "bb": ["sch", "ung", "ein", "keit", "ü"]}
    rows = [(i, make(parts[lang]), lang, 0.5) for i, lang in enumerate(["aa", "bb"] * 60)]
    rows += [(500, None, "aa", 0.1), (501, "12 ½ ² !?", "bb", 0.1), (502, make(parts["aa"]), None, 0.1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")
    known = language_id.learn_dictionaries(docs.where("doc_id < 60 or doc_id >= 500"))
    got = {r.doc_id: r for r in language_id.with_language(docs, known).collect()}
    assert all(got[i].lang_pred == lang and 0 < got[i].score <= 1 for i, _, lang, _ in rows[:120])
    assert [(got[i].lang_pred, got[i].score) for i in (500, 501)] == [("und", 0.0)] * 2
    assert {r.lang_pred for r in language_id.with_language(docs, {}).collect()} == {"und"}


@pytest.mark.parametrize(
    ("text", "spans"),
    [
        # All addresses and numbers are made up for the test.
        ("é mail a.b@c.de.", "email:7:15"),
        ("a@b.com_x@d.org", "email:0:7,email:7:15"),
        ("host 1.2.3.4.5.6.7.8 and 1.2.3.256", "ip:5:12,ip:13:20"),
        ("card 4111 1111 1111 1111 ok", "card:5:24"),
        ("card 4111 1111 1111 1112 no", ""),
        ("call +49 (30) 1234-5678.", "phone:5:23"),
        ("IBAN GB82 WEST 1234 5698 7654 32", "iban:5:32"),
        ("IBAN GB82 WEST 1234 5698 7654 33", ""),
        ("AT61 1904 3002 3457 3201 BIC", "iban:0:24"),
        ("ssn 078-05-1120, part 078-05-1120", "national_id:4:15"),
        ("9" * 20_000, ""),
        ("", ""),
        (None, ""),
    ],
)
def test_personal_data(spark, text, spans):
    docs = pii.with_personal_data(spark.createDataFrame([(1, text, "x")], "id int, text string, spans string"))
    row = docs.select(pii.span_text(F.col("spans")).alias("s"), pii.redacted(F.col("text"), F.col("spans")).alias("r")).first()
    assert row.s == spans
    assert (row.r == text) == (not spans)


def _base_spans(text):
    """E-mail and IP addresses, cards and phone numbers as plain regular expressions find them."""
    def luhn(digits):
        doubled = [int(d) * (2 if i % 2 else 1) for i, d in enumerate(reversed(digits))]
        return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0

    digits = lambda value: re.sub("[^0-9]", "", value)
    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(part) <= 255 for part in v.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda v: 14 <= len(digits(v)) <= 19 and luhn(digits(v))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 10 <= len(digits(v)) <= 15),
    ]
    found = [(m.start(), rank, m.end(), name) for rank, (name, p, ok) in enumerate(kinds) for m in re.finditer(p, text) if ok(m[0])]
    return ",".join(f"{name}:{start}:{end}" for start, _, end, name in sorted(found))


def test_base_spans_equal_plain_regular_expressions(spark):
    # Invented text made of pieces of addresses and numbers.
    random.seed(8)
    pieces = ["a@b.c", "@", ".", "1.2.3.4", "256", "+49", " ", "-", "(0)", "4111 1111 1111 1111", "é", "7", "30.", "x", "5500-0000-0000-0004", "😀"]
    texts = ["".join(random.choices(pieces, k=random.randrange(30))) for _ in range(1500)]
    docs = pii.with_personal_data(spark.createDataFrame(list(enumerate(texts)), "id int, text string").repartition(4))
    base = F.filter("spans", lambda s: s["kind"].isin([k.name for k in pii.BASE_KINDS]))
    got = {r.id: r.s for r in docs.select("id", pii.span_text(base).alias("s")).collect()}
    assert got == {i: _base_spans(t) for i, t in enumerate(texts)}


def test_long_list_of_numbers_takes_seconds(spark):
    docs = spark.createDataFrame([("12345, " * 150_000 + "a@b.co",)], "text string")
    started = time.monotonic()
    assert [s.kind for s in pii.with_personal_data(docs).first().spans] == ["email"]
    assert time.monotonic() - started < 60


def test_redaction_replaces_only_the_spans(spark):
    docs = pii.with_personal_data(spark.createDataFrame([("to a@b.co or 1.2.3.4!",)], "text string"))
    assert docs.select(pii.redacted(F.col("text"), F.col("spans"))).first()[0] == "to <EMAIL> or <IP>!"


PAGE = """<html><head><title>T</title></head><body><header><a href=x>Home</a></header><div class="cookie-notice">We use cookies here.</div>
<div id=content><h1>Title here</h1><p>First &amp; longer   paragraph of the article.</p><div class="ad">Buy now!</div><p>Short.</p>
<ul><li>One item<li>Two items</ul><form><label>Name</label><input></form><p>Last<br>words of it.</p></div>
<div class=sidebar><p>Popular posts are listed here.</p></div><section class="comments"><p>I liked this article.</p></section>
<script>if (a < b) "</p>"</script><footer>c 2020</footer></body></html>"""


LONG = "A long paragraph of the article. " * 8


@pytest.mark.parametrize("page", [
    "<article class='post tag-politics comments-open'><p>{}</p></article>", "<div class=page-with-header><p>{}</p></div>",
    "<div class=side-story><p>{}</p></div>",
])
def test_names_do_not_hide_the_article(page):
    assert html_text.main_text(page.format(LONG)) == LONG.strip()


def test_reader_comments_marked_up_as_articles_are_left_out():
    comment = "<article class='comment-body'><p>I liked this text, and I will read it again.</p></article>"
    assert html_text.main_text(f"<article><p>{LONG}</p></article><div>{comment * 2}</div>") == LONG.strip()


def test_formulas_stay():
    page = f"<article><p>{LONG}</p><p>Here <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds, as shown above.</p></article>"
    assert "Here x=2 holds" in html_text.main_text(page)


def _lowest_cut(evidence, edges):
    """The labels with the lowest cost, by trying all of them."""
    def cost(labels):
        against = sum(abs(e) for e, label in zip(evidence, labels, strict=True) if (e > 0) != label)
        return against + sum(w for a, b, w in edges if labels[a] != labels[b])
    return min(map(cost, itertools.product((False, True), repeat=len(evidence)))), cost


def test_minimum_cut_costs_no_more_than_any_other():
    random.seed(6)
    for _ in range(150):
        n = random.randrange(1, 9)
        evidence = [random.choice((-1, 1)) * random.uniform(0.1, 4) for _ in range(n)]
        edges = [(i - 1, i, random.uniform(0, 2)) for i in range(1, n)] + [(i, j, 0.5) for i in range(n) for j in range(i + 2, n) if random.random() < 0.3]
        lowest, cost = _lowest_cut(evidence, edges)
        assert cost(html_text.minimum_cut(evidence, edges)) == pytest.approx(lowest)


def test_very_long_page_takes_seconds():
    rows = "".join(f"<li><a href=x>Link {i}</a></li><p>{LONG}</p>" for i in range(20_000))
    started = time.monotonic()
    text = html_text.main_text(f"<main>{rows}</main>")
    assert text.count(LONG.strip()) == 20_000 and time.monotonic() - started < 30


@pytest.mark.parametrize("name", ["content has-sidebar", "with-sidebar", "no-comments", "search-page"])
def test_article_in_a_wrapper_named_after_something_else(name):
    beside = "<div class=comments><article><p>I liked it.</p></article></div><div class=sidebar><p>Popular posts.</p></div>"
    page = f"<div class='{name}'><article><p>{LONG}</p></article>{beside}</div>"
    assert html_text.main_text(page) == LONG.strip()


@pytest.mark.parametrize("box", ["related", "comments", "sidebar"])
def test_articles_in_a_box_beside_the_text_are_left_out(box):
    page = f"<div id=content><p>{LONG}</p></div><div class={box}><article><p>Another story.</p></article></div>"
    assert html_text.main_text(page) == LONG.strip()


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (PAGE, "Title here\nFirst & longer paragraph of the article.\nShort.\nOne item\nTwo items\nLast words of it."),
        (None, ""), ("", ""), ("<p>x", "x"), ("a < b", "a < b"), ("<nav><a>x</a></nav>", ""),
        ("<article>" + "<div>" * 3000 + "deep.", "deep."),
    ],
)
def test_main_text(html, text):
    assert html_text.main_text(html) == text


def test_main_text_of_a_table(spark):
    pages = spark.createDataFrame([(1, PAGE, "old"), (2, None, None)], "page_id int, html string, text string")
    got = html_text.with_main_text(pages)
    assert got.columns == ["page_id", "text"] and got.where("page_id = 2").first().text == ""


def test_minimum_cut_smooths_weak_evidence():
    assert html_text.minimum_cut([3.0, -0.5, 3.0, -4.0], [(0, 1, 1.0), (1, 2, 1.0), (2, 3, 0.5)]) == [True, True, True, False]


def test_benchmark_items_are_found_changed_or_not(spark):
    items = ["alpha beta gamma delta epsilon zeta eta theta iota kappa " + " ".join(f"k{i}" for i in range(40)), "short one", None, ""]
    changed = items[0].replace("k20", "other").replace("alpha", "ALPHA,")
    filler = " ".join(f"f{i}" for i in range(200))
    texts = [f"{filler} {items[0]} {filler}", f"{filler}. {changed}", filler, items[0][:100], "Short one!", None, "", f"{items[0]} {items[0]}"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame([*enumerate(items), (0, items[0])], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r for r in decontamination.benchmark_matches(docs, benchmark).collect()}
    assert set(got) == {(0, 0), (1, 0), (4, 1), (7, 0)}
    assert (got[0, 0].start_word, got[0, 0].n_words, got[0, 0].similarity) == (200, 50, 1.0)
    assert 0.8 <= got[1, 0].similarity < 1
    assert decontamination.benchmark_matches(docs.limit(0), benchmark).count() == 0


def test_fingerprint_index_meets_all_close_pairs_and_few_others(spark):
    random_ = np.random.default_rng(9)
    known = random_.integers(-(2**63), 2**63 - 1, (300, 2))
    changed = known.astype(object)
    for row in changed:
        for bit in random_.choice(128, 27, replace=False).tolist():
            flipped = (int(row[bit // 64]) ^ (1 << bit % 64)) % 2**64
            row[bit // 64] = flipped - 2**64 if flipped >= 2**63 else flipped
    table = lambda rows: spark.createDataFrame([(i, [int(x) for x in r]) for i, r in enumerate(rows)], "i int, f array<long>")
    index = table(known).select("i", F.explode(decontamination.block_keys(F.col("f"), decontamination.INDEXED_CHANGES)).alias("key"))
    asked = table(changed).select(F.col("i").alias("j"), F.explode(decontamination.block_keys(F.col("f"), decontamination.LOOKED_UP_CHANGES)).alias("key"))
    met = {tuple(r) for r in index.join(asked, "key").select("i", "j").distinct().collect()}
    assert all((i, i) in met for i in range(300))
    assert len(met) - 300 < 0.05 * 300 * 299


def test_benchmark_search_finds_what_a_direct_search_finds(spark):
    # Made-up items and documents that hold changed copies of them.
    random.seed(11)
    word = lambda: f"w{random.randrange(5000)}"
    items = [[word() for _ in range(random.randrange(12, 70))] for _ in range(25)]
    docs = []
    for i in range(150):
        copy = list(items[i % 25])
        for _ in range(random.choice((0, 1, 1, 2, 3))):
            copy[random.randrange(len(copy))] = word()
        docs.append([word() for _ in range(random.randrange(30))] + copy + [word() for _ in range(random.randrange(30))])
    shingles = lambda words: [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    wanted = set()
    for d, i in itertools.product(range(150), range(25)):
        own, text = set(shingles(items[i])), shingles(docs[d])
        windows = (set(text[at : at + len(own)]) for at in range(len(text)))
        if own & set(text) and max(len(own & w) / len(own | w) for w in windows) >= 0.8:
            wanted.add((d, i))
    table = lambda rows, name: spark.createDataFrame([(i, " ".join(r)) for i, r in enumerate(rows)], f"{name} long, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.benchmark_matches(table(docs, "doc_id"), table(items, "item_id")).collect()}
    assert got == wanted and len(wanted) > 60


def test_items_are_found_without_the_opening_that_all_share(spark):
    # Made-up questions behind one instruction; the texts hold the questions only.
    questions = [" ".join(f"q{i}x{j}" for j in range(24)) for i in range(40)]
    opening = " ".join(f"choose{j}" for j in range(20))
    benchmark = spark.createDataFrame([(i, f"{opening} {q}") for i, q in enumerate(questions)], "item_id long, text string")
    docs = spark.createDataFrame([*enumerate(questions), (99, opening)], "doc_id long, text string")
    found = decontamination.benchmark_matches(docs, benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.start_word) for r in found) == [(i, i, 0) for i in range(40)]


def test_changed_copy_of_a_repeated_benchmark_item_is_found(spark):
    words = [f"k{i}" for i in range(60)]
    benchmark = spark.createDataFrame([(i, " ".join(words)) for i in range(4)], "item_id long, text string")
    changed = " ".join([*words[:30], "other", *words[31:]])
    docs = spark.createDataFrame([(1, changed)], "doc_id long, text string")
    got = {r.item_id: r.similarity for r in decontamination.benchmark_matches(docs, benchmark).collect()}
    assert got == pytest.approx(dict.fromkeys(range(4), 51 / 61))


def test_quotes_are_removed_and_linked(spark):
    # Made-up messages.
    rows = [
        (1, 0, "Shall we meet?\nAt noon."), (1, 1, "> Shall we meet?\n> At noon.\nYes."), (1, 2, ">> At noon.\n> yes\nGood."),
        (1, 3, "> Shall we meet?\nI can't."), (1, 4, "> never said\nHm."), (2, 0, None), (2, 1, "a > b"), (None, 1, "> x\ny"),
    ]
    messages = spark.createDataFrame(rows, "conv_id long, turn int, text string")
    got = {(r.conv_id, r.turn): r for r in quotations.linked_conversations(messages).collect()}
    assert [got[1, i].text for i in range(5)] == ["Shall we meet?\nAt noon.", "Yes.", "Good.", "I can't.", "Hm."]
    assert [got[1, i].reply_to for i in range(5)] == [None, 0, 1, 0, 3]
    assert [(got[1, i].n_quotes, got[1, i].n_linked) for i in range(5)] == [(0, 0), (1, 1), (2, 2), (1, 1), (1, 0)]
    assert got[2, 0].text is None and got[2, 1].text == "a > b" and got[None, 1].text == "y"
