"""Benchmark decontamination that also catches questions asked again with other numbers, names or units.

Words are brought to a template: numbers (also after a sign or currency), units and names (runs of capitalised
words) become typed placeholders, all others are lower-cased without outer punctuation. A capitalised word that
opens a sentence may be a name or not, so each text has two templates, one for either reading. Windows of 8
template words are joined by hash between documents and benchmark items. An occurrence is a series of windows at
one distance between the two texts; it counts if it spans 13 words or the whole item, and if its placeholders are
consistent: each value of the item stands for one value in the document throughout.

Verbatim copies need no template: any 13 words that both texts hold in a row count, whatever stands around them.

Before the join, document windows pass a bit table of the benchmark's windows of fixed size (1 MB), so only
windows that probably match are shuffled; a benchmark that fills the table makes the join larger, never wrong.

Defined results: null texts have no words. Items of fewer than 8 words, template windows with fewer than 4 plain
words and verbatim ones with fewer than 4 words that are more than signs match nothing, as any text could hold them. Documents without ``doc_id`` are not reported.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeworks.llm.storage import stored
from lakeworks.llm.word_arrays import _MULTIPLIERS, Words, mix, range_hashes, word_blocks

WINDOW, PLAIN_WORDS, LEAKED_WORDS = 8, 4, 13
TABLE_BITS = 23
# Units of measure and money, as they are written after a number.
UNITS = ("mm cm m km in inch inches ft feet foot yd yard yards mile miles mg g kg lb lbs oz gram grams kilogram kilograms pound pounds "
         "ton tons ml l liter liters litre litres gallon gallons s sec second seconds min minute minutes h hour hours day days week "
         "weeks month months year years mph kph hz khz mhz w kw kwh v a j kj cal kcal percent % $ € £ usd eur dollar dollars cent cents "
         "euro euros degrees meter meters metre metres kilometer kilometers kilometre kilometres").split()
_NUMBER, _NAME, _UNIT = mix(np.arange(1, 4, dtype=np.uint64))
_VERBATIM, _INSIDE, _OPENING = range(3)
_WINDOW_TYPE = "id long, form int, position int, first_word int, end_word int, window long, slots array<long>"
_PUNCTUATION = np.zeros(256, dtype=bool)
_PUNCTUATION[list(b"\"'()[]{}.,;:!?*_`")] = True
# The bytes of + - $ and of the pound, yen, euro and minus signs in UTF-8.
_SIGN = np.zeros(256, dtype=bool)
_SIGN[list("+-$£¥€−".encode())] = True
_SENTENCE_END = np.zeros(256, dtype=bool)
_SENTENCE_END[list(b".!?:\n")] = True


def _trimmed(words: Words) -> Words:
    """The same words without punctuation at their ends; a word of punctuation only becomes empty."""
    start, end = words.start.copy(), words.end.copy()
    while (more := np.flatnonzero((start < end) & _PUNCTUATION[words.data[np.minimum(start, len(words.data) - 1)]])).size:
        start[more] += 1
    while (more := np.flatnonzero((start < end) & _PUNCTUATION[words.data[end - 1]])).size:
        end[more] -= 1
    return Words(words.rows, words.data, words.offsets, start, end, words.first)


def _unit_hashes() -> np.ndarray:
    return np.sort(np.concatenate([w.hashes(lower=True) for w in word_blocks(pa.array([" ".join(UNITS)]))]))


@dataclass
class Template:
    """One reading of a block of texts. Token i covers the words at[i]:at[i + 1] of ``words``, which ``tokens`` counts per text."""

    form: int
    size: int
    tokens: Words
    at: np.ndarray
    key: np.ndarray
    value: np.ndarray
    slot: np.ndarray
    weak: np.ndarray


def _numbers(bare: Words) -> np.ndarray:
    """Marks words that begin with a digit, after any signs."""
    start, last = bare.start.copy(), len(bare.data) - 1
    while (more := np.flatnonzero((start < bare.end) & _SIGN[bare.data[start.clip(max=last)]])).size:
        start[more] += 1
    lead = bare.data[start.clip(max=last)]
    return (start < bare.end) & (lead >= 0x30) & (lead <= 0x39)


def templates(words: Words, units: np.ndarray) -> Iterator[Template]:
    """The words as they are, then the templates without and with names that open a sentence."""
    bare = _trimmed(words)
    value = bare.hashes(lower=True)
    lead = words.data[bare.start.clip(max=len(words.data) - 1)]
    capital = (lead >= 0x41) & (lead <= 0x5A) & (bare.start < bare.end)
    number = _numbers(bare)
    every = np.arange(len(value) + 1)
    none = np.zeros(len(value), dtype=bool)
    signs = ~(number | capital | (lead >= 0x61) & (lead <= 0x7A) | (lead >= 0x80)) | (bare.start == bare.end)
    yield Template(_VERBATIM, LEAKED_WORDS, words, every, value, value, none, signs)
    opens = np.ones(len(value), dtype=bool)
    opens[1:] = _SENTENCE_END[words.data[words.end[:-1] - 1]] | (words.data[words.end[:-1].clip(max=len(words.data) - 1)] == 0x0A)
    opens[words.first[:-1][words.counts() > 0]] = True
    unit = np.isin(value, units) & np.append(False, number[:-1])
    touching = np.append(False, (bare.end == words.end)[:-1]) & (bare.start == words.start)
    for form, name in ((_INSIDE, capital & ~opens), (_OPENING, capital)):
        name = name & ~unit
        at = np.flatnonzero(~(name & np.append(False, name[:-1]) & touching & ~opens))
        ends = np.append(at, len(value))
        key = np.select([number, unit, name], [_NUMBER, _UNIT, _NAME], value)[at]
        slot = (number | unit | name)[at]
        yield Template(form, WINDOW, replace(words, first=np.searchsorted(at, words.first)), ends, key,
                       range_hashes(value, at, ends[1:], _MULTIPLIERS[1]), slot, slot)


def _windows(table: np.ndarray | None):
    """A task function that lists the windows of (id, text) rows, in all forms, that are in the bit table."""
    units = _unit_hashes()

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_blocks(batch.column("text")):
                if not len(words.start):
                    continue
                for t in templates(words, units):
                    starts, row = t.tokens.windows(t.size)
                    if not len(starts):
                        continue
                    key = mix(range_hashes(t.key, starts, starts + t.size, _MULTIPLIERS[0]) + np.uint64(t.form))
                    weak_before = np.concatenate([[0], np.cumsum(t.weak)])
                    keep = weak_before[starts + t.size] - weak_before[starts] <= t.size - PLAIN_WORDS
                    if table is not None:
                        bit = key >> np.uint64(64 - TABLE_BITS)
                        keep &= (table[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 > 0
                    starts, row, key = starts[keep], row[keep], key[keep]
                    inside = starts[:, None] + np.arange(t.size)
                    size = t.slot[inside].sum(axis=1)
                    place = lambda at, first: pa.array((at - first[row]).astype(np.int32))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("id").take(pa.array(row + words.rows.start)), pa.array(np.full(len(row), t.form, dtype=np.int32)),
                         place(starts, t.tokens.first), place(t.at[starts], words.first), place(t.at[starts + t.size], words.first),
                         pa.array(key.view(np.int64)), pa.ListArray.from_arrays(
                            np.concatenate([[0], np.cumsum(size)]).astype(np.int32), t.value[inside][t.slot[inside]].view(np.int64))],
                        names=["id", "form", "position", "first_word", "end_word", "window", "slots"])

    return listed


def _bit_table(windows: DataFrame) -> np.ndarray:
    """Bits of all window hashes, gathered as at most 2**17 whole words of 64 bits."""
    bit = F.shiftrightunsigned("window", 64 - TABLE_BITS)
    rows = windows.groupBy(F.shiftright(bit, 6).alias("at")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(window, {64 - TABLE_BITS}) & 63 AS INT))")).alias("bits")).collect()
    table = np.zeros(1 << (TABLE_BITS - 6), dtype=np.int64)
    for at, bits in rows:
        table[at] = bits
    return table.view(np.uint8)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Occurrences of benchmark items (item_id, text) in documents (doc_id, text).

    Returns doc_id, item_id, first_word and n_words of the occurrence, and n_changed, the number of placeholder
    values that differ from the item's.
    """
    items = benchmark.where("item_id IS NOT NULL").select(F.col("item_id").alias("id"), "text").mapInArrow(_windows(None), _WINDOW_TYPE)
    found = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").alias("id"), "text").mapInArrow(_windows(_bit_table(items)), _WINDOW_TYPE)
    sizes = items.groupBy(F.col("id").alias("item_id"), "form").agg(F.countDistinct("position").alias("item_windows"))
    items = items.select("window", "form", F.col("id").alias("item_id"), F.col("position").alias("item_at"), F.col("slots").alias("item_slots")).distinct()
    met = found.join(items, ["window", "form"]).select(
        F.col("id").alias("doc_id"), "item_id", "form", "position", "first_word", "end_word", (F.col("position") - F.col("item_at")).alias("shift"),
        F.arrays_zip("item_slots", "slots").alias("slots"))
    met = stored(met, "benchmark-windows")  # small, and read twice
    place = ["doc_id", "item_id", "form", "shift"]
    series = met.groupBy(*place).agg(F.countDistinct("position").alias("windows"), F.min("first_word").alias("first_word"), F.max("end_word").alias("end_word"))
    values = met.select(*place, F.explode("slots").alias("slot")).select(*place, "slot.*").distinct().groupBy(*place).agg(
        F.count("*").alias("pairs"), F.countDistinct("item_slots").alias("values"), F.sum((F.col("item_slots") != F.col("slots")).cast("long")).alias("n_changed"))
    needed = F.when(F.col("form") == _VERBATIM, 1).otherwise(F.least("item_windows", F.lit(LEAKED_WORDS - WINDOW + 1)))
    leaked = series.join(sizes, ["item_id", "form"]).where(F.col("windows") >= needed)
    leaked = leaked.join(values, place, "left").where("pairs IS NULL OR pairs = values").withColumn("n_changed", F.coalesce("n_changed", F.lit(0)))
    # The forms find most occurrences more than once: those inside another one go.
    before = Window.partitionBy("doc_id", "item_id").orderBy("first_word", F.desc("end_word"), "n_changed", "form", "shift").rowsBetween(Window.unboundedPreceding, -1)
    leaked = leaked.withColumn("reached", F.max("end_word").over(before)).where("reached IS NULL OR end_word > reached")
    return leaked.select("doc_id", "item_id", "first_word", (F.col("end_word") - F.col("first_word")).alias("n_words"), "n_changed")


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every occurrence of a benchmark item in the documents table."""
    return benchmark_leaks(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
