"""Language identification that looks up whole words first and backs off to shorter and shorter n-grams.

The model holds log frequencies per language of frequent words and of character n-grams (4 to 1 characters,
with marks for word ends). A text's words are scored one by one: a known word by its own frequencies, any
other by the mean of its n-grams of the greatest length that is known at all. The sums over all words give
the language and, normalised, its probability.

The model is fitted on a sample of labelled texts of bounded size (``TRAINING_TEXTS``), drawn for each language on its
own, so that rare ones are learned as well. Its tables are bounded too (``WORDS``, ``GRAMS``) and hold what is frequent
in any language, so it can be sent to every task.

Defined results: a text that is null or has no letters, or any text without a fitted language, is ``und`` with
score 0. Of languages with equal scores the first in alphabetical order is taken.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.session import in_small_batches

TRAINING_TEXTS = 8_000
WORDS, GRAMS, LONGEST = 50_000, 50_000, 4
UNKNOWN = "und"
_WORD = re.compile(r"[a-zß-öø-ÿ]+(?:[^\W\d_]+)?|[^\W\d_]+")  # letters; common ones first, which match faster
_REMEMBERED = 200_000


@dataclass(frozen=True)
class LanguageModel:
    """Log frequencies: a row for each word or n-gram, a column for each language."""

    languages: list[str]
    words: dict[str, int]
    grams: dict[str, int]
    weights: np.ndarray


class _WordScores(dict):
    """Maps words to their rows of scores; the rows of unknown words are made when first met."""

    def __init__(self, model: LanguageModel):
        super().__init__(model.words)
        self.model = model
        self.table = np.concatenate([model.weights, np.zeros((1024, len(model.languages)))])
        self.used = len(model.weights)

    def rows(self, words: list[str]) -> np.ndarray:
        found = np.fromiter(map(self.get, words, repeat(-1)), dtype=np.int64, count=len(words))
        unknown = np.flatnonzero(found < 0).tolist()
        if unknown:
            self._learn(list(dict.fromkeys(words[i] for i in unknown)))
            found[unknown] = [self[words[i]] for i in unknown]
        return found

    def _learn(self, words: list[str]) -> None:
        """Gives each word the mean of its n-grams of the greatest length that is known at all, or zeros."""
        grams, counts = [], []
        get = self.model.grams.get
        for word in words:
            marked = f"^{word}$"
            for n in range(min(LONGEST, len(marked)), 0, -1):
                known = [row for i in range(len(marked) - n + 1) if (row := get(marked[i:i + n])) is not None]
                if known:
                    break
            grams += known
            counts.append(len(known))
        end = self.used + len(words)
        while end > len(self.table):
            self.table = np.concatenate([self.table, np.zeros_like(self.table)])
        if grams:
            size, weights = np.array(counts), self.model.weights[grams]
            own = np.repeat(np.arange(len(words)), size)
            for language, column in enumerate(weights.T):
                self.table[self.used:end, language] = np.bincount(own, column, len(words)) / np.maximum(size, 1)
        self.update(zip(words, range(self.used, end)))
        self.used = end


def _log_frequencies(counts: DataFrame, item: str, most: int, languages: list[str]) -> tuple[list[str], np.ndarray]:
    """Smoothed log frequencies of the ``most`` items with the greatest share of a language. Takes (lang, item, n)."""
    sizes = dict(counts.groupBy("lang").agg(F.sum("n")).collect())
    per_language = [F.sum(F.when(F.col("lang") == language, F.col("n")).otherwise(0)).alias(f"n{i}") for i, language in enumerate(languages)]
    share = F.array_max(F.array(*[F.col(f"n{i}") / F.lit(float(sizes[language])) for i, language in enumerate(languages)]))
    rows = counts.groupBy(item).agg(F.count("*"), *per_language).orderBy(F.desc(share), item).limit(most).collect()
    table = np.array([r[2:] for r in rows], dtype=float).reshape(len(rows), len(languages))
    return [r[0] for r in rows], np.log((table + 0.5) / (table.sum(axis=0) + 0.5 * max(len(rows), 1)))


def fit(labelled: DataFrame, texts: int = TRAINING_TEXTS) -> LanguageModel:
    """Learns from ``text`` and ``lang``; of more than about ``texts`` rows a fixed pseudo-random part is used.

    Each language gives as many texts as any other, or all it has. Copies of a text are drawn together and count once.
    """
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("size")).collect()
    shares = [(r.lang, min(1 << 20, (texts << 20) // (len(sizes) * r["size"]) + 1)) for r in sizes]
    drawn = F.lit(False)
    for language, share in shares:
        drawn = F.when(F.col("lang") == language, F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share).otherwise(drawn)
    part = labelled.where(drawn).distinct()
    words = part.select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word")).where("word != ''")
    words = words.groupBy("lang", "word").agg(F.count("*").alias("n")).persist()
    languages = sorted(r[0] for r in words.select("lang").distinct().collect())
    marked = words.select("lang", "n", F.concat(F.lit("^"), "word", F.lit("$")).alias("word"))
    grams = marked.select("lang", "n", "word", F.explode(F.sequence(F.lit(1), F.lit(LONGEST))).alias("size")).where(F.length("word") >= F.col("size"))
    grams = grams.select("lang", "n", F.explode(F.expr("transform(sequence(1, length(word) - size + 1), i -> substring(word, i, size))")).alias("gram"))
    word_list, word_weights = _log_frequencies(words, "word", WORDS, languages)
    gram_list, gram_weights = _log_frequencies(grams, "gram", GRAMS, languages)
    words.unpersist()
    return LanguageModel(languages, {w: i for i, w in enumerate(word_list)},
                         {g: len(word_list) + i for i, g in enumerate(gram_list)}, np.concatenate([word_weights, gram_weights]))


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Returns ``row`` (a struct of all input columns), lang_pred (the language of ``text``) and score (its probability)."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = _WordScores(model)
        for batch in batches:
            found = []
            for text in batch.column("row").field("text"):
                words = _WORD.findall((text.as_py() or "").lower())
                # The pattern takes numeric signs like ½ for letters.
                if not model.languages or not any(map(str.isalpha, chain.from_iterable(words))):
                    found.append((UNKNOWN, 0.0))
                    continue
                rows = scores.rows(words)
                sums = scores.table[rows].sum(axis=0)
                best = int(np.argmax(sums))
                found.append((model.languages[best], float(1 / np.exp(sums - sums[best]).sum())))
                if scores.used > len(model.weights) + _REMEMBERED:
                    scores = _WordScores(model)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                names=["row", "lang_pred", "score"])
        pa.default_memory_pool().release_unused()  # the worker stays for the next stages

    rows = in_small_batches(docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row")))
    return rows.mapInArrow(scored, f"row {rows.schema['row'].dataType.simpleString()}, lang_pred string, score double")


def held_out(doc_id: Column) -> Column:
    """The quarter of the documents that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, with the mark of those that the model has not learned from."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit(docs.where(~held_out(F.col("doc_id"))))
    return predict(docs.select("doc_id", "text"), model).select(
        "row.doc_id", held_out(F.col("row.doc_id")).alias("held_out"), "lang_pred", "score")
