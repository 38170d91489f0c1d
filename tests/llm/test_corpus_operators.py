"""Each operator against a plain version or a round trip, on small made-up texts with odd rows."""

from __future__ import annotations

import os
import random
import zlib

import pytest
from pyspark.sql import functions as F

from martlake.llm import (decontamination, language_id, licenses, main_text, ngram_join, packing, personal_data,
                          quality_rules, repeated_spans, url_filter)
from tests.llm.conftest import ODD


def made_up(seed: int, words: int, kinds: int = 500) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(kinds)}" for _ in range(words)]


def test_licenses(table):
    texts = ["Some text.\nLicensed under the Apache License, Version 2.0.", "RELEASED!! UNDER!! THE!! MIT!! LICENSE.!!",
             "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software.",
             "This file has an unheard-of license.", *ODD]
    rows = {r["doc_id"]: r for r in licenses.recognise_licenses(table(texts)).collect()}
    assert [rows[i]["licenses"] for i in range(4)] == [["Apache-2.0"], ["MIT"], ["MIT"], []]
    assert rows[3]["n_unknown"] == 1
    assert all(rows[i]["licenses"] == [] for i in range(4, len(texts)))


def test_licences_over_line_breaks(table):
    texts = ["Text by me. All rights\nreserved.", "# This work is dedicated to the public\n# domain."]
    rows = licenses.recognise_licenses(table(texts)).orderBy("doc_id").collect()
    assert [r["licenses"] for r in rows] == [["All-Rights-Reserved"], ["CC0-1.0"]]


def test_personal_data_spans():
    # Made-up numbers: a card number and an account number that pass their checksums.
    text = "mail a.b@c.example.com, card 4111 1111 1111 1111, ip 10.0.0.255 and 10.0.0.256, call +1 (017) 555-7713"
    found = [(kind, text[a:b]) for a, kind, b in personal_data.base_spans(text)]
    assert found == [("email", "a.b@c.example.com"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"),
                     ("phone", "+1 (017) 555-7713")]
    account = "transfer to account GB82 WEST 1234 5698 7654 32 today"
    assert [k for _, k, _ in personal_data.scored_spans(account)] == ["iban"]
    assert not personal_data.scored_spans(account.replace("GB82", "GB83"))


def test_account_numbers_before_capitals_and_long_secrets():
    # Made up for the test: account numbers that pass their checksums, and a secret.
    first, second, secret = "ES91 2100 0418 4502 0005 1332", "GB82 WEST 1234 5698 7654 32", "a1B2" * 50
    text = f"AB12 {first} BIC, {first} {second} AND token {secret}."
    assert [text[a:b] for a, _, b in personal_data.scored_spans(text)] == [first, first, second, secret]


def test_masking_keeps_clean_rows(table):
    out = personal_data.mask_personal_data(table([*ODD, "to x@y.example.org now"]))
    rows = [r["text"] for r in out.orderBy("doc_id").collect()]
    assert rows[:-1] == ODD and rows[-1] == "to [email] now"
    assert out.columns == ["doc_id", "text", "key"]


def test_url_rules(spark):
    urls = ["http://A.example.org/es/1", "http://example.org/en/12", "http://x.org/", "http://x.org", "https://x.com/de/1",
            "https://www.casino-x.example.com/a", "https://x.example.com/casino", "no url", None, ""]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    rows = url_filter.filter_urls(pages).orderBy("page_id").collect()
    assert [r["rule"] for r in rows] == ["example.org/es/", "example.org/en/1", "org/", None, "com/de/"] + [None] * 5
    assert [r["verdict"] for r in rows] == ["block", "block", "allow", "allow", "block", "block"] + ["allow"] * 4
    assert rows[0]["host"] == "a.example.org" and rows[7]["host"] == rows[8]["path"] == ""


def test_repeated_spans_match_brute_force(table):
    shared = made_up(1, 60)
    texts = [" ".join(made_up(i, 40) + shared[i % 5: 30 + i] + made_up(i + 50, 30)) for i in range(12)]
    texts += [texts[3], " ".join(shared[:19]), " ".join(shared + shared), *ODD]
    seen, expected = set(), []
    for text in texts:
        words = (text or "").split()
        covered = [False] * len(words)
        for i in range(len(words) - 19):
            window = tuple(words[i: i + 20])
            if window in seen:
                covered[i: i + 20] = [True] * 20
            seen.add(window)
        expected.append(" ".join(w for w, c in zip(words, covered) if not c))
    rows = repeated_spans.remove_repeated_spans(table(texts)).orderBy("doc_id").collect()
    assert [r["kept"] for r in rows] == expected
    assert [r["n_words"] for r in rows] == [len((t or "").split()) for t in texts]


def test_statistics_match_brute_force(table):
    line = " ".join(made_up(2, 12))
    texts = [" ".join(made_up(i, 100, 30)) for i in range(5)] + [f"{line}\n{line}\n\n# $ {line}", "a " * 40, *ODD]
    rows = quality_rules.with_statistics(table(texts)).orderBy("row.doc_id").collect()
    for text, row in zip(texts, rows):
        words = (text or "").split()
        windows = [tuple(words[i: i + 8]) for i in range(len(words) - 7)]
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
        lines = [x for x in (text or "").split("\n") if x.strip()]
        stats = row["stats"]
        assert (stats["n_words"], stats["word_chars"], stats["n_dup_lines"], stats["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))


def test_rules_reject_what_labels_call_bad(spark, table):
    texts = [" ".join(made_up(i, 60) if i % 3 else [w + "###" for w in made_up(i, 60)]) for i in range(90)]
    docs = table(texts)
    labels = docs.select("doc_id", F.when(F.col("doc_id") % 3 == 0, 0).otherwise(1).alias("quality"))
    kept = {r["doc_id"] for r in quality_rules.keep_good(docs, labels).collect()}
    assert kept == {i for i in range(90) if i % 3}
    assert quality_rules.keep_good(docs, labels.limit(0)).count() == 90


def test_language_of_held_out_texts(spark):
    rng = random.Random(3)
    syllables = {"aa": ["ka", "lo", "mi", "ti"], "bb": ["sch", "er", "und", "en"]}
    text = lambda x: " ".join("".join(rng.choices(syllables[x], k=3)) for _ in range(30))
    known = spark.createDataFrame([(i, text(x), x) for i, x in enumerate(["aa", "bb"] * 30)], "doc_id long, text string, lang string")
    model = language_id.train(known)
    new = spark.createDataFrame([(i, text(x)) for i, x in enumerate(["aa", "bb"] * 10)] + [(20, None), (21, "123 !")],
                                "doc_id long, text string")
    rows = language_id.identify_languages(new, model).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in rows] == ["aa", "bb"] * 10 + ["und", "und"]
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_test_items_are_found_whole_only(spark, table):
    items = [" ".join(made_up(i, 30, 3000)) for i in range(40)]
    filler = lambda i: " ".join(made_up(i + 100, 150, 3000))
    texts = [f"{filler(i)} {items[i].upper()} {filler(i + 50)}" for i in range(10)] + [filler(i) + " " + items[i][:30] for i in range(10)]
    bench = spark.createDataFrame([*enumerate(items), (98, None), (99, "too short")], "item_id long, text string")
    found = decontamination.find_test_items(table(texts + ODD), bench).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(i, i) for i in range(10)}
    assert decontamination.find_test_items(table(texts), bench.limit(0)).count() == 0


def test_test_items_in_other_case(spark, table):
    item = "Über die Straße führt ÉTÉ comme hiver der Weg nach Σίσυφος zurück ins große Dörfchen"
    bench = spark.createDataFrame([(0, item)], "item_id long, text string")
    found = decontamination.find_test_items(table([f"So: {t}. Ja" for t in (item, item.upper(), item.lower())]), bench)
    assert sorted((r["doc_id"], r["score"] > 0.99) for r in found.collect()) == [(0, True), (1, True), (2, True)]


def test_short_test_items_and_scripts_without_spaces(spark, table):
    long = "春眠不覚暁処処聞啼鳥夜来風雨声花落知多少"
    bench = spark.createDataFrame([(0, "Who wrote Faust?"), (1, long), (2, "漢字"), (3, "3 + 4 = 7 ?"), (4, "..."), (5, "")],
                                  "item_id long, text string")
    texts = ["So: who wrote FAUST, then", "who never wrote Faust", f"今日は{long}です", "新漢字表", "3+4=7", *ODD[:5]]
    found = decontamination.find_test_items(table(texts), bench).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(0, 0), (2, 1), (3, 2), (4, 3)}


def test_main_text():
    page = """<html><head><title>T</title><script>var a="<p>x</p>";</script></head><body><nav><a href=/>Home</a></nav>
    <div class="ad">Buy</div><article><h1>Head &amp; line</h1><p>One <b>two</b><br>three<p>four
    five</p><div class="comments"><p>Nice</p></div></article><footer>&copy; me</footer></body></html>"""
    assert main_text.main_text(page) == "Head & line\nOne two\nthree\nfour five"
    plain = "<div><a href=a>Menu</a></div>" + "<p>A long enough sentence of the article.</p>" * 5
    assert main_text.main_text(plain).count("\n") == 4 and "Menu" not in main_text.main_text(plain)
    assert main_text.main_text("") == "" and main_text.main_text("<p") == "<p"


def test_main_text_keeps_short_blocks():
    long, menu = "A long enough sentence of the article. " * 5, "<ul class=menu><li>One<li>Two<li>Three</ul>"
    blocks = ["Heading", long, "Short.", long, "Between menus.", long, "The end."]
    parts = [f"<div><div><p>{b}</p></div></div>" for b in blocks]
    page = "<div>Login</div>" + menu + "".join(parts[:4]) + menu + parts[4] + menu + "".join(parts[5:]) + menu + "<div>Imprint</div>"
    assert main_text.main_text(page).split("\n") == [b.strip() for b in blocks]


def test_longer_text_overrules_article():
    long = "A long enough sentence of the article, with a second clause."
    page = "<article><h2>Read next</h2></article><div>" + f"<p>{long}</p>" * 9 + "</div>"
    assert main_text.main_text(page).split("\n") == [long] * 9
    page = f"<div>{long * 4}</div><article><h1>Title</h1>" + f"<p>{long}</p>" * 9 + "<ul class=share><li>a<li>b<li>c</ul><p>End</article>"
    assert main_text.main_text(page).split("\n") == ["Title", *[long] * 9, "End"]


@pytest.mark.parametrize("before, after", [
    ('<div class="content has-sidebar">', "</div>"), ('<div class="post comments-closed">', "</div>"),
    ('<div class="sidebar-layout">', "</div>"), ('<div id="widget">', "</div>"), ('<svg class="logo" width="9"/>', ""),
    ("<svg><path/></svg>", ""), ("<object-view>", "</object-view>"), ("<select-box open>", "</select-box>"),
    ("<object data='x'>", ""), ('<div class="entry-header"><b>Title</b></div>', "")])
@pytest.mark.parametrize("article", ["div", "article"])
def test_main_text_keeps_articles_in_named_wrappers(before, after, article):
    # A made-up page.
    blocks = [f"Paragraph {i} " + "with some words " * 12 for i in range(4)]
    asides = ('<div class="sidebar-left">Seen on other pages</div><div class="ad">Buy now</div>',
              '<div class="comments-list">' + "<p>I think so too, and more than that</p>" * 60 + "</div>")
    page = f"<body>{asides[0]}<{article}>{before}{''.join(f'<p>{b}</p>' for b in blocks)}{after}</{article}>{asides[1]}</body>"
    title = ["Title"] if "Title" in before else []
    assert main_text.main_text(page).split("\n") == title + [b.strip() for b in blocks]


def test_word_ids_equal_the_tokenizers():
    from tokenizers import Tokenizer
    file = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    whole, words, rng = Tokenizer.from_file(file), packing.WordIds(file), random.Random(4)
    # Made-up mixes of special tokens, letters that change length in lower case, signs and spaces.
    parts = ["<|endoftext|>", "<|ENDOFTEXT|>", "<|", "|>", "İ", "TARİHİ", ".", "!?", "ß", "don't", "I'LL", "'S", "e\u0301",
             "Word", "4,5", "漢字", "\t", "\n", " ", " ", "\u00a0", "#", "$%", "ﬁ", "\u0307", "😀", "_", "-"]
    words.most = 3000  # fewer than come
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=rng.randrange(9)))
        assert words.of(text) == b"".join(i.to_bytes(4, "little") for i in whole.encode(text, add_special_tokens=False).ids)


def test_packing_round_trip(table):
    from tokenizers import Tokenizer
    texts = [" ".join(made_up(i, 1 + 37 * i)).capitalize() + "." for i in range(40)] + ODD
    rows = packing.pack(table(texts)).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))
    for doc_id, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        pieces = sorted((r for r in rows if r["doc_id"] == doc_id), key=lambda r: r["start"])
        assert [r["start"] for r in pieces] == [sum(p["length"] for p in pieces[:k]) for k in range(len(pieces))]
        assert sum(r["length"] for r in pieces) == len(ids) == pieces[0]["doc_tokens"]
        for r in pieces:
            part = b"".join(i.to_bytes(4, "little") for i in ids[r["start"]: r["start"] + r["length"]])
            assert zlib.crc32(part) == r["ids_crc32"]
    for sequence in {r["sequence_id"] for r in rows}:
        held = sorted((r["offset"], r["length"]) for r in rows if r["sequence_id"] == sequence)
        assert all(a + n == b for (a, n), (b, _) in zip(held, held[1:])) and held[0][0] == 0 and sum(held[-1]) <= 2048


@pytest.mark.parametrize("block", [256, 3])
def test_similarity_join_matches_brute_force(table, monkeypatch, block):
    monkeypatch.setattr(ngram_join, "BLOCK_TEXTS", block)
    base = made_up(5, 120, 5000)
    texts = [" ".join(base[:60] + [f"x{i}"] + base[61:]) for i in range(10)] + [" ".join(base)] * 3
    texts += [" ".join(made_up(i, 80, 5000)) for i in range(5)] + ODD
    grams = [{tuple(w[i: i + 5]) for i in range(max(1, len(w) - 4))} if (w := (t or "").split()) else set() for t in texts]
    alike = lambda a, b: bool(a and b) and len(a & b) >= 0.8 * len(a | b)
    links = [sum(alike(a, b) for j, b in enumerate(grams) if i != j) for i, a in enumerate(grams)]
    rows = ngram_join.ngram_jaccard_join(table(texts)).orderBy("doc_id").collect()
    assert [r["n_links"] for r in rows] == links
    assert [r["class_id"] for r in rows] == [0] * 13 + list(range(13, len(texts)))


def test_repeated_rows_leave_one(spark):
    text = " ".join(made_up(1, 50))
    rows = [(1, text), (1, text), (2, text), (3, "another text"), (None, "no id"), (None, "no id either")]
    kept = ngram_join.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r["doc_id"] or 0 for r in kept) == [0, 0, 1, 3]


def test_near_duplicates_keep_columns_of_any_name(spark):
    rows = [(i, "some words that come again and again in here", f"c{i}", i, None) for i in (1, 2, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, _copy string, place long, `a.b` string")
    kept = ngram_join.drop_near_duplicates(table)
    assert kept.columns == table.columns
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted((r for r in rows if r[0] != 2), key=repr)


def test_language_sample_takes_the_smallest_hashes(spark):
    """The same documents whatever the rows' order, and no more than asked for."""
    docs = spark.range(400).selectExpr("id AS doc_id", "concat('hello there ', id) AS text", "'en' AS lang").unionByName(
        spark.range(400, 800).selectExpr("id AS doc_id", "concat('bom dia ', id) AS text", "'pt' AS lang"))
    models = [language_id.train(d, per_language=50) for d in (docs, docs.repartition(5).orderBy(F.rand(3)))]
    found = [{tuple(r) for r in language_id.identify_languages(docs, m).select("doc_id", "lang_pred", "entropy").collect()} for m in models]
    assert found[0] == found[1] and {p for _, p, _ in found[0]} == {"en", "pt"}


def test_hits_do_not_depend_on_the_size_of_the_benchmark(spark, table):
    items = [" ".join(made_up(i, 12 + 3 * i, 2000)) for i in range(25)] + ["Who wrote Faust?", "Paris"]
    texts = [" ".join(made_up(i + 100, 90, 2000) + items[i].split()[: 12 + 2 * i] + made_up(i + 200, 90, 2000)) for i in range(25)]
    texts += ["we asked who wrote Faust again", "a week in Paris", *ODD]
    bench = spark.createDataFrame(list(enumerate(items)) * 2, "item_id long, text string")
    found = lambda b, **more: {(r["doc_id"], r["item_id"], round(r["score"], 9)) for r in
                               decontamination.find_test_items(table(texts), b, **more).collect()}
    whole = found(bench)
    assert {(25, 25), (26, 26), (0, 0)} <= {h[:2] for h in whole} and len(whole) > 10
    assert found(bench, index_chars=700) == whole
    longer = bench.union(spark.createDataFrame([(99, " ".join(made_up(99, 5000, 2000)))], bench.schema))
    assert {h[:2] for h in found(longer)} == {h[:2] for h in whole}
    kept = {r["doc_id"] for r in decontamination.drop_contaminated(table(texts), bench.where("item_id > 24")).collect()}
    assert kept == set(range(len(texts)))
    kept = {r["doc_id"] for r in decontamination.drop_contaminated(table(texts), bench.where("item_id > 24"), least_words=3).collect()}
    assert kept == set(range(len(texts))) - {25}
