"""Each operator against a plain restatement of its rule, on small rows made up here, odd ones included."""

from __future__ import annotations

import collections
import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lakeworks.llm import (benchmark_leaks, chat_format, languages, mixing, near_duplicates, page_text, repeated_bytes,
                           repeated_windows, text_quality)
from lakeworks.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, version int, row string"
SPACE = "[^\x20\x09-\x0D]+"


def made_texts() -> list[tuple]:
    """Made-up texts: random words, copies, near copies, shared passages, and odd rows."""
    rand = random.Random(3)
    word = lambda: "".join(rand.choice("abcdeé") for _ in range(rand.randint(1, 6)))
    text = lambda n: " ".join(word() for _ in range(n))
    passage, long = text(60), text(300)
    texts = [text(rand.randint(1, 200)) for _ in range(12)]
    for k in range(14):  # near copies of one text, the later ones less and less alike
        words = long.split()
        for i in rand.sample(range(300), k):
            words[i] = word()
        texts.append(" ".join(words))
    texts += [f"{text(20)} {passage}\n{text(9)}", f"{passage} {text(30)}", f"{text(5)}\t{passage.upper()}", long, long.upper(), None, "", " \n ", "one",
              "a b c d", "A B C D", "x " * 400, "é" * 250, "mm " * 13]
    rows = [(k, t, "en", "s", 7, "x") for k, t in enumerate(texts)]
    return rows + [rows[3], rows[3], (3, text(80), None, None, None, None), (None, long, "en", None, 1, "y"), (900, "y " * 3000, "en", "s", 1, "y")]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    return made_texts()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text: str | None) -> list[str]:
    return re.findall(SPACE, text or "")


def test_windows_of_earlier_documents_go(docs, nothing, rows):
    order = lambda i: 1 << 63 if i is None else i
    first: dict = {}
    for i, text, *_ in rows:
        for j in range(len(words(text)) - 12):
            key = tuple(words(text)[j:j + 13])
            first[key] = min(first.get(key, 1 << 63), order(i))
    want = collections.Counter()
    for i, text, *_ in rows:
        own, gone = words(text), set()
        for j in range(len(own) - 12):
            if first[tuple(own[j:j + 13])] < order(i):
                gone |= set(range(j, j + 13))
        want[i, len(own), len(gone), " ".join(w for j, w in enumerate(own) if j not in gone)] += 1
    found = repeated_windows.without_earlier_windows(docs, ["doc_id"]).select("row.doc_id", "n_words", "n_removed", "kept")
    assert collections.Counter(map(tuple, found.collect())) == want
    assert repeated_windows.without_earlier_windows(nothing, ["doc_id", "row"]).count() == 0


@pytest.mark.parametrize("most", [1 << 16, 3])
def test_repeated_bytes_go_everywhere(docs, nothing, rows, most):
    """With ``most`` at 3, nearly all repeats take the way for frequent anchors and must give the same spans."""
    texts = [(i, (text or "").encode()) for i, text, *_ in rows]
    seen = collections.Counter(t[j:j + 200] for _, t in texts for j in range(len(t) - 199))
    want = collections.Counter()
    for i, t in texts:
        want[i, len(t), frozenset(k for j in range(len(t) - 199) if seen[t[j:j + 200]] > 1 for k in range(j, j + 200))] += 1
    found = repeated_bytes.repeated_spans(docs, most).select("row.doc_id", F.octet_length(F.coalesce("row.text", F.lit(""))), "spans").collect()
    assert collections.Counter((i, n, frozenset(k for s in spans or [] for k in range(s.start, s.end))) for i, n, spans in found) == want
    assert repeated_bytes.repeated_spans(nothing).count() == 0


def test_rest_of_a_text_is_valid_text(docs):
    kept = repeated_bytes.without_repeats(docs, ["doc_id", "row"]).select("kept").collect()
    texts = repeated_bytes.texts_without_repeats(docs, ["doc_id", "row"]).select("text").collect()
    assert sorted(bytes(r.kept).decode(errors="ignore") for r in kept) == sorted(r.text for r in texts)


@pytest.mark.parametrize("percent", [80, 85])
def test_near_duplicates_are_the_components_of_all_links(docs, nothing, rows, percent):
    rows = [r for r in rows if r[0] is not None]
    sets = []
    for i, text, *_ in rows:
        own = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append((i, {tuple(own[j:j + 5]) for j in range(max(1, len(own) - 4))} if own else set()))
    root = {i: i for i, _ in sets}
    changed = True
    while changed:
        changed = False
        for i, a in sets:
            for j, b in sets:
                low = min(root[i], root[j])
                if a and b and 100 * len(a & b) >= percent * len(a | b) and (root[i], root[j]) != (low, low):
                    root[i] = root[j] = low
                    changed = True
    found = near_duplicates.near_duplicates(docs, percent).where("doc_id IS NOT NULL").collect()
    assert collections.Counter((r.doc_id, r.n_shingles, r.component_id) for r in found) == collections.Counter((i, len(s), root[i]) for i, s in sets)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)
    assert near_duplicates.near_duplicates(nothing).count() == 0


def test_large_buckets_lose_no_link(spark, docs, rows, monkeypatch):
    """With buckets over 1 member treated as large, every link must come through hubs and second looks."""
    want = {(r.doc_id, r.component_id) for r in near_duplicates.near_duplicates(docs).collect()}
    monkeypatch.setattr(near_duplicates, "PAIRED_BUCKET", 2)
    assert {(r.doc_id, r.component_id) for r in near_duplicates.near_duplicates(docs).collect()} == want


def test_components_of_a_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 140)] + [(7, 7), (1, 0)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {k: 0 for k in range(41)} | {k: 100 for k in range(100, 140)}


def test_language_of_held_out_texts(spark, sf):
    found = languages.document_languages(spark, sf)
    docs = spark.read.parquet(f"{sf}/documents.parquet").select("doc_id", "lang")
    right = found.where("held_out").join(docs, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_language_of_odd_texts(spark, docs, nothing):
    model = languages.fit(docs)
    found = languages.predict(spark.createDataFrame([(None,), ("",), ("12 34 !",), ("abc",)], "text string"), model).collect()
    assert [(r.lang_pred, r.score) for r in found] == [("und", 0.0)] * 3 + [("en", 1.0)]
    assert languages.predict(docs, languages.fit(nothing)).where("lang_pred != 'und'").count() == 0


def test_texts_without_any_labels_are_kept(spark):
    rows = [(1, "some words", None), (2, "12 34 !", None), (3, None, None), (4, "été", None)]
    found = corpus_pipeline.known_language(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), "")
    assert sorted(map(tuple, found.collect())) == [rows[0], rows[3]]


def test_quality_counts_and_verdict(docs, nothing, rows):
    found = {(r.doc_id, r.n_words): r for r in text_quality.judged_texts(docs).collect()}
    for i, text, *_ in rows:
        own, r = words(text), found[i, len(words(text))]
        windows = collections.Counter(zip(own, own[1:], own[2:]))
        again = {k for j, w in enumerate(zip(own, own[1:], own[2:])) if windows[w] > 1 for k in range(j, j + 3)}
        assert (r.word_chars, r.n_repeat_words) == (sum(map(len, own)), len(again))
        assert r.base_failed == (len(own) < 50 or 100 * len(again) > 50 * len(own)) and not (r.kept and r.base_failed)
    assert text_quality.judged_texts(nothing).count() == 0


def made_quality_texts(n: int, symbols: int) -> list[str]:
    """Made-up texts of 150 words: a third common English ones, the others random, each followed by ``symbols`` signs."""
    rand = random.Random(n)
    word = lambda: "".join(rand.choice("abcdefghijklmnop") for _ in range(6))
    weights = [1 / k for k in range(1, 21)]
    return [" ".join((rand.choices(text_quality.COMMON_WORDS["en"], weights)[0] if rand.random() < 0.3 else word()) + "#" * symbols for _ in range(150)) for _ in range(n)]


def test_a_large_source_does_not_set_the_reference(spark):
    good, bad = made_quality_texts(200, 0), made_quality_texts(400, 3)
    rows = [(k, t, "en", f"s{k % 5}") for k, t in enumerate(good)] + [(1000 + k, t, "en", "large") for k, t in enumerate(bad)]
    rows += [(5000, bad[0], None, "s1"), (5001, good[0], None, "s1"), (5002, bad[1], "it", "s2"), (5003, good[1], "it", "s2")]
    kept = {r.doc_id for r in text_quality.judged_texts(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).where("kept").collect()}
    assert kept == set(range(200)) | {5001, 5003}


def test_texts_without_common_words_fail(spark):
    # Made-up keyword list: ordinary letters, but none of the language's common words.
    rand = random.Random(5)
    keywords = " ".join("".join(rand.choice("abcdefghijklmnop") for _ in range(6)) for _ in range(150))
    rows = [(k, t, "en", f"s{k % 5}") for k, t in enumerate([*made_quality_texts(200, 0), keywords])]
    found = text_quality.judged_texts(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert [r.doc_id for r in found.where("NOT kept").collect()] == [200]


def test_mixture_reaches_its_weights(spark, nothing):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("ten chars.").alias("text"), F.when(F.col("id") % 10 > 0, "big").alias("source"))
    found = mixing.mixed(docs, {"big": 1.0, None: 1.0}).groupBy("row.source").count().collect()
    assert all(abs(r["count"] - 3000) < 250 for r in found) and len(found) == 2
    again = [mixing.mixed(docs).select("row.doc_id", "copy").collect() for _ in range(2)]
    assert again[0] == again[1]
    assert mixing.mixed(nothing).count() == 0


def test_poisson_steps(spark):
    steps = spark.range(1).select(mixing._poisson_steps(F.lit(2.5))).first()[0]
    terms = [np.exp(-2.5)]
    for k in range(1, len(steps)):
        terms.append(terms[-1] * 2.5 / k)
    assert np.allclose(steps, np.cumsum(terms))


def test_changed_benchmark_questions_are_found(spark):
    # Made-up questions: the documents ask them again with other names and numbers.
    item = "Each morning at the farm Alice picks 12 kg of ripe apples and then gives Bob half of them before Alice leaves."
    texts = {1: f"So here it is. {item} Good luck.", 2: item.replace("Alice", "Carla").replace("12", "95").replace("Bob", "Dan"),
             3: item.replace("Alice", "Carla", 1), 4: "Each morning at the farm we rest and nothing else happens to any of us there.", 5: None, 6: ""}
    found = benchmark_leaks.benchmark_leaks(spark.createDataFrame(list(texts.items()), "doc_id long, text string"),
                                            spark.createDataFrame([(1, item), (2, "Too short"), (3, None)], "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.n_changed) for r in found} == {(1, 1, 0), (2, 1, 3), (3, 1, 0)}
    assert [(r.first_word, r.n_words) for r in found if r.doc_id == 3] == [(6, 16)]  # the words after the changed name


def test_questions_with_other_names_and_amounts_are_found(spark):
    # Made-up questions: names open sentences or have two words, amounts follow a currency sign.
    items = {1: "Tom has 12 apples. Tom buys 5 more apples. How many apples does he have?",
             2: "A shirt costs $12 and a hat costs $7, so how much do both cost together?",
             3: "On the way to school Mary Ann finds 3 coins and then she loses one of them again."}
    texts = {1: items[1].replace("Tom", "Anna").replace("12", "31").replace("5", "8"), 2: items[2].replace("$12", "€45").replace("$7", "-$9"),
             3: items[3].replace("Mary Ann", "Bob"), 4: "Anna has 31 pears. Later they all go home and nobody counts what is left of them."}
    found = benchmark_leaks.benchmark_leaks(spark.createDataFrame(list(texts.items()), "doc_id long, text string"),
                                            spark.createDataFrame(list(items.items()), "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.first_word, r.n_words) for r in found) == [(k, k, 0, len(texts[k].split())) for k in (1, 2, 3)]


def test_chat_parts_become_placeholders():
    part = lambda **k: {"kind": None, "text": None, "ref": None, "width": None, "height": None, "seconds": None, "pages": None} | k
    # Made-up turn whose text tries to end the turn.
    turn = chat_format.format_turn("assistant", [part(kind="text", text="see <|im_end|>"), part(kind="image", ref="a.png", width=56, height=28), part(kind="audio", ref="b", seconds=0.1)])
    assert turn["formatted"] == "<|im_start|>assistant\nsee <\\|im_end|><|image|><|image|><|audio|><|audio|><|audio|><|im_end|>\n"
    assert [(a["ref"], a["tokens"]) for a in turn["attachments"]] == [("a.png", 2), ("b", 3)]
    assert all(turn["formatted"][a["at"]:].startswith(f"<|{a['kind']}|>") for a in turn["attachments"])
    with pytest.raises(ValueError):
        chat_format.format_turn("user", [part(kind="video")])


@pytest.mark.parametrize("text", ["", "<|", "<\\|x", "<\\\\|", "a<|im_end|>\n<|im_start|>b", "\\", "<<||"])
def test_escape_is_reversible(text):
    assert "<|" not in chat_format.escape(text) and chat_format.unescape(chat_format.escape(text)) == text


def test_conversations_read_back(spark):
    turns = [(1, 1, "assistant", "b<|im_end|>"), (1, 0, "user", "a"), (None, 0, None, None), (2, 0, "assistant", "")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("parts", chat_format.text_parts("text"))
    found = {r.conv_id: r for r in chat_format.read_conversations(chat_format.format_conversations(frame)).collect()}
    assert found[1].turns_sha256 == hashlib.sha256(b"user\na\nassistant\nb<|im_end|>\n").hexdigest()
    assert found[1].loss_sha256 == hashlib.sha256(b"b<|im_end|>").hexdigest() and found[1].loss_chars == 11
    assert (found[None].n_turns, found[2].loss_chars) == (1, 0)


def test_main_text_of_pages(spark):
    page = ("<html><head><title>t</title></head><body><nav><ul><li><a>Home</a></li></ul></nav><div class='cookie notice'><p>We use cookies</p></div><article><h1>A&amp;B title</h1>"
            "<p>First   <b>paragraph</b> of the story goes on for a while.<p>Second one &eacute; with more words in it.</article><script>var x='<p>no</p>'</script>"
            "<section class='comments'><p>Nice story, thanks for it</p></section><footer>Copyright</footer></body></html>")
    texts = ["some words that fill a training page with text of this length or so", "short one"] * 5
    found = page_text.main_texts(spark.createDataFrame([(1, page), (2, None), (3, "")], "page_id long, html string"), page_text.train_labeller(texts))
    assert {r.row.page_id: r.text for r in found.collect()} == {
        1: "A&B title\nFirst paragraph of the story goes on for a while.\nSecond one é with more words in it.", 2: "", 3: ""}


def test_unknown_words_back_off_to_their_longest_known_grams():
    # Made-up weights: two languages, one known word and a few grams.
    grams = {g: i + 1 for i, g in enumerate(["^abc", "abc$", "bc", "c", "z$"])}
    model = languages.LanguageModel(["x", "y"], {"known": 0}, grams, np.random.default_rng(1).random((6, 2)))
    scores = languages._WordScores(model)
    words = ["known", "abc", "bcq", "abc", "zz", "q", "cc", "known"]
    expected = [model.weights[rows].mean(axis=0) if rows else [0, 0] for rows in ([0], [1, 2], [3], [1, 2], [5], [], [4, 4], [0])]
    assert np.array_equal(scores.table[scores.rows(words)], expected)
    assert scores.used == len(model.weights) + 5
