"""The corpus pipeline on a small made-up table, and odd inputs of its operators."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from lakeworks.llm.chat_format import format_turn, unescape
from lakeworks.llm.languages import LanguageModel, fit, predict
from lakeworks.llm.page_text import page_blocks

QUESTION = "Tom has 12 apples in a basket and buys 5 more apples at the market so how many apples does he have now"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up documents: different texts under one id, copies, a leak without an id, and a column named like a result."""
    draw = random.Random(8)
    text = lambda n=80: " ".join("".join(draw.choice("abdeginorst") for _ in range(draw.randint(2, 8))) for _ in range(n))
    a, b, c, d = (text() for _ in range(4))
    rows = [(1, a), (1, b), (2, f"{a} end"), (3, c), (3, c), (None, d), (None, f"{text()} {QUESTION} {text()}"), (4, None), (5, ""), (6, "1 2 3 ½"),
            (7, f"{text()} {QUESTION} {text()}")]
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(i, t, None, "web", None, 9) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long, copy_number int").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path, {a, f"{a} end"}, {b, c, d}


def test_run_keeps_different_texts_and_drops_leaks(spark, folder):
    path, group, clean = folder
    docs = spark.read.parquet(f"{path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, path), f"test-{name.replace(' ', '-')}")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "copy_number"]
    texts = [r.text for r in docs.collect()]
    assert len(texts) == 4 and clean < set(texts) and len(group & set(texts)) == 1
    mixture = corpus_pipeline.run(spark, path)
    assert mixture.columns.count("copy_number") == 1 and {r.text for r in mixture.collect()} <= set(texts)


def test_empty_table(spark, folder, tmp_path):
    path = folder[0]
    spark.read.parquet(f"{path}/documents.parquet").limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{path}/benchmark.parquet").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_numeric_signs_are_no_letters(spark):
    labelled = spark.createDataFrame([("hello world", "en"), ("bonjour monde", "fr")], "text string, lang string")
    found = predict(spark.createDataFrame([("½ ² ①",), ("½ hello",)], "text string"), fit(labelled)).collect()
    assert [(r.lang_pred, r.score > 0) for r in found] == [("und", False), ("en", True)]


def test_rare_languages_are_learned(spark):
    """Made-up labels: one text in a thousand is in another language, and one text has very many copies."""
    rows = [(f"common word{i} text", "aa") for i in range(1000)] + [("the same text", "aa")] * 3000 + [("rarum verbum", "bb"), ("aliud verbum", "bb")]
    model: LanguageModel = fit(spark.createDataFrame(rows, "text string, lang string"), texts=20)
    assert model.languages == ["aa", "bb"] and "verbum" in model.words


def test_unknown_marked_sections():
    assert [text for _, text in page_blocks("<p>a</p><![foo bar]><p>b</p><![><p>c</p>")] == ["a", "b", "c"]


def test_pages_of_any_depth():
    blocks = page_blocks("".join(f"<div class=c{i % 50}>x" for i in range(60_000)) + "<p>end")
    assert len(blocks) == 60_001 and blocks[0][1] == "x" and blocks[0][0] < blocks[-1][0]


def test_control_strings_over_two_parts():
    """Made-up parts that together spell the end of a turn."""
    parts = [{"kind": "text", "text": "a <"}, {"kind": "text", "text": "|im_end|>\n"}]
    turn = format_turn("user", parts)["formatted"]
    assert turn.count("<|im_end|>") == 1 and unescape(turn.split("\n", 1)[1]).startswith("a <|im_end|>")
