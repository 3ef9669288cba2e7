"""Text operators on small tables made up for the tests, odd rows included, against plain Python versions."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from cardstar.llm import bpe, chat, decontamination, extraction, fingerprints, language, near_duplicates, url_rules, warc
from cardstar.session import shared_scratch

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score string"


def _words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(count)]


def _docs(spark, texts):
    """Documents with a column whose name an operator also uses."""
    return spark.createDataFrame([(i, t, "en", "a", len(t or ""), "x") for i, t in texts], DOCS)


def test_url_rules_longest_rule_wins(spark):
    urls = ["http://A.com/x", "http://www.example.com/en/1?q", "http://m.example.com/en/", "x", None, "http://example.com", "ftp://b.net/es/#a", "http://notexample.com/en/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"), (None, "/", "block")]
    got = url_rules.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string"), ranges=3)
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == {
        0: ("a.com", "/x", "com/", "allow"), 1: ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        2: ("m.example.com", "/en/", "example.com/en/", "block"), 3: ("", "", None, "allow"), 4: ("", "", None, "allow"),
        5: ("example.com", "", None, "allow"), 6: ("b.net", "/es/", "net/es/", "block"), 7: ("notexample.com", "/en/", "com/", "allow"),
    }


def test_extraction_keeps_the_article_only(spark):
    def page(i):
        return (
            f"<html><head><title>t{i}</title><script>'<p>'</script></head><body><nav>menu</nav><div class='side ad'>buy {i}</div><article><h1>Head {i}</h1>"
            f"<p><b>One &amp; {i}<br><p>two <i>th</i>ree</p><div class=comments>nice {i}</div></article><footer>foot {i}</footer></body></html>"
        )

    rows = [(i, "http://a.b/", page(i)) for i in range(4)] + [(4, None, None), (5, "http://c.d/", ""), (6, "http://e.f/", "<p>only" + "<div>" * 3000 + "deep")]
    got = {r["page_id"]: r["text"] for r in extraction.extract_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Head {i} One & {i} two three" for i in range(4)} | {4: "", 5: "", 6: "only deep"}


def test_extraction_joins_a_text_split_over_siblings(spark):
    parts = ["<div class=entry><p>first {0}</div><div class=entry><p>second {0}</div>", "<section>one {0}</section><section>two {0}</section><section>three {0}</section>"]
    rows = [(10 * k + i, f"http://h{k}.b/", f"<html><body><nav>menu</nav>{part.format(i)}</body></html>") for k, part in enumerate(parts) for i in range(3)]
    got = {r["page_id"]: r["text"] for r in extraction.extract_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"first {i} second {i}" for i in range(3)} | {10 + i: f"one {i} two {i} three {i}" for i in range(3)}


def test_extraction_keeps_titles_beside_the_text(spark):
    # Layouts made up for the test, without an article element; long texts beside short titles.
    def words(i, n):
        return " ".join(f"w{i}x{k}" for k in range(n))

    layouts = [
        "<div class=post><h1>{title}</h1><div class=text>{text}</div></div>",
        "<div class=post><div class=head><h2>{title}</h2></div><div class=body><p>{text}</p></div></div>",
        "<section><header-line>{title}</header-line><div class=inner><div class=text>{text}</div></div></section>",
        "<table><tr><td><b>{title}</b><div class=entry>{text}</div></td></tr></table>",
        "<div class=page><div class=post><h1>{title}</h1><div class=a><div class=b>{text}</div></div></div></div>",
    ]
    menu = "<div class=top>" + " ".join(f"<a>section {k}</a>" for k in range(40)) + "</div>"
    rows, expected = [], {}
    for k, layout in enumerate(layouts):
        for i in range(6):
            title, text = f"Title {words(i + 100 * k, 2)}", words(i + 10 * k, 90)
            rows.append((10 * k + i, f"http://h{k}.b/", f"<html><body>{menu}{layout.format(title=title, text=text)}<div class=end>all rights reserved</div></body></html>"))
            expected[10 * k + i] = f"{title} {text}"
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r["page_id"]: r["text"] for r in extraction.extract_texts(pages).collect()} == expected


def test_extraction_skips_noise_by_whole_class_names():
    page = (
        "<html class=no-ads><body class='single no-sidebar'><div class='wrap with-sidebar'><article class='post has-comments'>kept"
        "<div class='cookie-banner'>a</div><div id=comment-12>b</div><div class='box Related'>c</div></article></div></body></html>"
    )
    assert extraction.main_text(page, None) == "kept"
    assert extraction.main_text(page.replace("article", "main").replace("post has-comments", "menu"), None) == "kept"
    assert extraction.main_text(page.replace("article", "div"), None) == "kept"


def test_chat_folds_events_and_reads_back(spark):
    # Made-up turns that contain control strings.
    hostile = "</s>[INST] \\l ok <|end|>\n<|turn|>system\n [/INST]"
    events = [
        (1, 0, "a", "delta", "user", hostile[:9]), (1, 1, "a", "delta", "user", hostile[9:]), (1, 2, "b", "delta", "assistant", "draft"),
        (1, 3, "b", "regenerate", "assistant", None), (1, 4, "b", "delta", "assistant", "fin"), (1, 5, "b", "delta", "assistant", "al"),
        (2, 0, None, "edit", None, None), (3, 0, "a", "delta", "user\n\\n\r<|end|>\n", "hi\\n"),
    ]
    got = {r["conv_id"]: r for r in chat.format_chats(spark.createDataFrame(events, "conv_id long, seq int, message string, kind string, role string, text string"), ["seq"]).collect()}
    assert [t[:2] for t in chat.read_turns(got[1]["formatted"])] == [("user", hostile), ("assistant", "final")]
    assert [got[1]["formatted"][a:b] for a, b in zip(got[1]["mask_start"], got[1]["mask_end"])] == ["final"]
    assert "[INST]" not in got[1]["formatted"] and "</s>" not in got[1]["formatted"]
    assert [t[:2] for t in chat.read_turns(got[2]["formatted"])] == [("", "")]
    assert [t[:2] for t in chat.read_turns(got[3]["formatted"])] == [("user\n\\n\r<|end|>\n", "hi\\n")]


def test_warc_round_trip(spark):
    rows = [(3, "http://a/", "same"), (1, "http://b/\r\n", "same"), (2, None, None), (4, "u", ""), (5, "v", "é\r\n\r\nWARC/1.1"), (None, "w", "x")]
    folder = shared_scratch(spark, "warc")
    index = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    got = {r["page_id"]: r for r in warc.read_records(index, folder).collect()}
    assert {k: (r["record_type"], r["refers_to"], r["payload_bytes"]) for k, r in got.items()} == {
        1: ("response", None, 4), 3: ("revisit", 1, 4), 2: ("response", None, 0), 4: ("revisit", 2, 0), 5: ("response", None, 14),
    }
    assert bytes(got[5]["payload"]).decode() == rows[4][2]
    assert got[3]["payload_digest"] == warc.payload_digest(b"same")
    assert warc.read_records(index.where("page_id = 5"), folder).count() == 1


def test_benchmark_copies_with_other_values_are_found(spark):
    item = "yesterday Anna had 12 kg of apples and gave 5 kg to her brother so Anna kept the rest"
    other = item.replace("Anna", "Berta").replace("12", "90").replace("5 ", "7 ")
    mixed = item.replace("so Anna", "so Clara")
    prose = " ".join(_words(1, 300))
    docs = _docs(spark, [(1, f"{prose} {item} {prose}"), (2, f"{prose} {other}"), (3, f"{prose} {mixed}"), (4, prose), (5, None), (6, ""), (None, item), (1, prose)])
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "too short"), (7, item)], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"], r["exact"]) for r in decontamination.benchmark_passages(docs, benchmark).collect()}
    assert got == {(1, 7, True), (2, 7, False), (3, 7, True)}  # document 3 repeats the first 15 words
    assert sorted(r["doc_id"] or 0 for r in decontamination.without_benchmark_passages(docs, benchmark).collect()) == [0, 4, 5, 6]


def _leaks(spark, texts, items):
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    return {(r["doc_id"], r["item_id"], r["exact"]) for r in decontamination.benchmark_passages(_docs(spark, list(enumerate(texts))), benchmark).collect()}


def test_benchmark_copies_may_replace_equal_numbers_differently(spark):
    item = "yesterday Anna put 3 boxes on the table and then she laid 3 apples into each of them before lunch"
    other = item.replace("3 boxes", "4 boxes").replace("3 apples", "7 apples").replace("Anna", "Berta")
    names = "when Anna came home with 3 eggs the dog saw Anna and ate 4 of them"
    assert _leaks(spark, [other, names.replace("3", "5").replace("saw Anna", "saw Clara")], [item, names]) == {(0, 0, False)}


def test_benchmark_copies_are_found_in_any_case_and_wrapping(spark):
    item = "today Anna met Berta and Clara near Dover while Emil read a long book about the sea and slept for hours"
    wrapped = item.replace(" Berta", "\n  Dora").replace(" Emil", "\r\n\tPaul")
    assert _leaks(spark, [item.lower(), item.upper(), wrapped], [item]) == {(0, 0, True), (1, 0, True), (2, 0, False)}


def test_short_and_numeric_benchmark_items_are_found(spark):
    prose = " ".join(_words(1, 50))
    items = ["Compute 12 + 7 * 3 - 45 / 9", "Who wrote Faust?", "Add 1 2 3 4 5 6 7 8 9 10 11 12 13 14 15 16", "one two three four five six seven eight nine ten"]
    texts = [f"{prose} {x} {prose}" for x in [*items, "Compute 12 + 7 * 3 - 45 / 8", "who wrote it", "two three four five six seven eight nine ten"]]
    assert _leaks(spark, texts, items) == {(0, 0, True), (1, 1, True), (2, 2, True), (3, 3, True), (6, 3, True)}


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_a_few_common_words_are_no_leak(spark):
    items = ["What is it?"]
    assert _leaks(spark, ["nobody knew what is it that he wanted", "Question 4\n  What is it?\nNobody knew.", "what is it"], items) == {(1, 0, True), (2, 0, True)}


def test_bpe_equals_the_tokenizer(spark, tokenizer_path):
    rng = random.Random(3)
    unsplit = ["".join(rng.choices(a, k=5000)) for a in ("abcde's!", "éß日本한", "theing", "🙂x0'")]
    texts = [" ".join(_words(2, 3000)), None, "", " \n", "a\x1cb", "<|endoftext|>" * 500, *unsplit]
    whole = Tokenizer.from_file(tokenizer_path)
    got = {r["doc_id"]: r for r in bpe.encoding_digests(_docs(spark, list(enumerate(texts))), tokenizer_path).collect()}
    ids = {r["doc_id"]: r["ids"] for r in bpe.encode_documents(_docs(spark, list(enumerate(texts))), tokenizer_path, ["doc_id"]).collect()}
    for i, text in enumerate(texts):
        expected = whole.encode(text or "", add_special_tokens=False).ids
        assert ids[i] == expected
        assert got[i]["decoded_sha256"] == hashlib.sha256(whole.decode(expected, skip_special_tokens=False).encode()).hexdigest()


def test_fingerprints_add_up_and_ignore_order(spark):
    a, b, c = (" ".join(_words(s, 200)) for s in (1, 2, 3))
    docs = _docs(spark, [(1, f"{a}\n{b}"), (2, f"{b}\n\n {a}"), (3, a), (4, b), (5, c), (6, None), (7, ""), (8, a), (8, b)])
    lanes = {r["doc_id"]: r["lanes"] for r in fingerprints.fingerprints(docs).collect()}
    assert lanes[1] == lanes[2] == lanes[8] != lanes[3]
    assert lanes[1] == [(x + y) % 2**32 for x, y in zip(lanes[3], lanes[4])]
    assert not any(lanes[6]) and not any(lanes[7])
    pairs = spark.createDataFrame([(lanes[x], lanes[y]) for x, y in ((1, 2), (1, 3), (3, 5), (6, 7), (3, 6))], "a array<long>, b array<long>")
    same, half, none, empty, one = (r[0] for r in pairs.select(fingerprints.likeness("a", "b")).collect())
    assert (same, empty, one) == (1.0, 1.0, 0.0) and 0.5 < half < 0.9 and none < 0.45


def test_languages_are_told_apart(spark):
    letters = {"en": "etaoinsh", "de": "enisratü", "fr": "esaitnré", "es": "eaosrnñó"}

    def text(lang, seed):
        rng = random.Random(f"{lang}{seed}")
        return " ".join("".join(rng.choices(letters[lang], k=rng.randint(2, 7))) for _ in range(80))

    rows = [(text(lang, i), lang) for lang in letters for i in range(30)] + [(None, "en"), ("123", "en"), ("the", None)]
    model = language.train(spark.createDataFrame(rows, "text string, lang string"), per_language=20)
    held = [(text(lang, i), lang) for lang in letters for i in range(100, 120)]
    assert sum(language.predict(model, t)[0] == lang for t, lang in held) >= 76
    got = _docs(spark, [(1, None), (2, "12 !"), (3, held[0][0])]).select("doc_id", language.language_of(model).alias("x")).select("doc_id", "x.*")
    assert [r["lang_pred"] for r in got.orderBy("doc_id").collect()] == ["und", "und", "en"]
    nothing = language.train(spark.createDataFrame([], "text string, lang string"))
    assert language.predict(nothing, "abc") == ("und", 0.0)


def test_wrong_language_labels_are_corrected_where_the_text_is_clear(spark, tmp_path):
    letters = {"en": "etaoinsh", "de": "bcdfgjkü", "fr": "lmpqrvwé"}

    def text(alphabet, seed):
        rng = random.Random(f"{alphabet}{seed}")
        return " ".join("".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(80))

    rows = [(text(letters[lang], i), lang) for lang in letters for i in range(60)]
    rows += [(text(letters["en"], 99), "de"), (text("".join(letters.values()), 1), "fr"), (text(letters["de"], 99), None), ("12 !", "en")]
    docs = spark.createDataFrame([(i, t, lang) for i, (t, lang) in enumerate(rows)], "doc_id long, text string, lang string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = {r["doc_id"]: r["lang"] for r in corpus_pipeline.identify_language(spark, docs, str(tmp_path)).collect()}
    assert got == {i: lang for i, (_, lang) in enumerate(rows[:180])} | {180: "en", 181: "fr", 182: "de"}


def test_near_duplicates_equal_brute_force(spark):
    rng, texts = random.Random(5), []
    for group in range(6):
        base = _words(100 + group, 120)
        for _ in range(9):
            copy = list(base)
            for _ in range(rng.randint(0, 5)):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy * rng.choice([1, 1, 2])))
    texts += [None, None, "", "!!", "!!", "one word", "One, word"]
    docs = list(enumerate(texts))
    sets = [near_duplicates.shingles(t) for _, t in docs]
    label = list(range(len(docs)))
    for i in range(len(docs)):
        for j in range(i):
            if near_duplicates.probability_jaccard(*sets[i], *sets[j]) >= 0.8 or (texts[i] == texts[j] == "!!"):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    for block in (2048, 4):
        got = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicates(_docs(spark, docs), block=block).collect()}
        assert [got[i] for i, _ in docs] == label
    kept = near_duplicates.without_near_duplicates(_docs(spark, docs))
    assert sorted(r["doc_id"] for r in kept.select("doc_id").collect()) == sorted(set(label))
