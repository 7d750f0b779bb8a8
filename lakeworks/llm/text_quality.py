"""Quality rules for texts: counts with fixed limits, then the distance of two histograms from the language's usual ones.

A text that passes the fixed rules is compared with its language: how its characters spread over six classes,
and how often it uses each of the language's most common words. Both are measured by the Jensen-Shannon
distance to the language's reference. Short texts have uneven histograms by chance, so each comparison is left
out below a length (``LEAST_CHARS``, ``LEAST_WORDS``).

References are built from texts that pass the fixed rules, first per source and then over the sources, so a
source with many documents counts no more than others. Characters take medians in both steps, which odd texts
hardly move. Common words are too rare for medians and take means; a text may go up to a share of the distance
that a text without any common word has (``WORD_LIMIT``), so that such a text always fails.

All steps are built-in column functions. Counts are stored once per document, without its text, so the
references cost no second reading of the texts.

Defined results: null texts have no words and fail. Texts without a language, and languages with fewer than
``LEAST_DOCUMENTS`` texts to learn from, are compared with the reference of all languages, in which the letters
of all scripts are one class. Languages without a list of common words are compared by characters only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.llm.storage import stored

LEAST_CHARS, LEAST_WORDS = 200, 100
LEAST_DOCUMENTS = 100
CHARACTER_DISTANCE, WORD_LIMIT = 0.3, 0.78
# The most common words of each language.
COMMON_WORDS = {
    "en": "the of and to in is that for it with as was on be at by this are from or".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als".split(),
    "fr": "de la le et les des en un du une que est pour qui dans par sur au pas avec".split(),
    "es": "de la que el en y a los se del las un por con no una su para es al".split(),
}
COMMON = 20
CLASSES = ["small", "letters", "digits", "space", "marks", "symbols"]
_SPACE = r"[\\x20\\x09-\\x0D]"


def text_counts(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, lang, source, the counts of the fixed rules, the six character classes and the common-word counts."""
    common = "CASE lang " + " ".join(f"WHEN '{lang}' THEN array({', '.join(repr(w) for w in words)})" for lang, words in COMMON_WORDS.items()) + " ELSE CAST(array() AS array<string>) END"
    every = ", ".join(repr(w) for w in sorted({w for words in COMMON_WORDS.values() for w in words}))
    longest = max(len(w) for words in COMMON_WORDS.values() for w in words)
    base = docs.select("doc_id", "lang", "source", F.coalesce("text", F.lit("")).alias("text"))
    split = base.select("*", F.expr(f"filter(split(text, '{_SPACE}+'), w -> w != '')").alias("words"), F.expr("regexp_replace(text, '[a-z]+', '')").alias("rest"))
    # transform(array(x), v -> ...)[0] gives x a name, so it is computed once.
    repeated = """CASE WHEN size(words) < 4 THEN 0L ELSE transform(
        array(sort_array(transform(sequence(0, size(words) - 3), i -> struct(xxhash64(words[i], words[i + 1], words[i + 2]) AS h, i AS i)))),
        s -> aggregate(sort_array(transform(filter(s, (x, k) -> x.h = get(s, k - 1).h OR x.h = get(s, k + 1).h), x -> x.i)),
                       struct(0L AS n, -3 AS last), (a, i) -> struct(a.n + least(3, i - a.last) AS n, i AS last)).n)[0] END"""
    duplicates = f"transform(array(filter(split(text, '\\n'), l -> l rlike '[^\\\\x20\\\\x09-\\\\x0D]')), l -> size(l) - size(array_distinct(l)))[0]"
    found = f"transform(filter(words, w -> length(w) <= {longest} AND lower(w) IN ({every})), w -> lower(w))"
    counted = split.select(
        "doc_id", "lang", "source", F.size("words").cast("long").alias("n_words"), F.expr("cast(length(array_join(words, '')) AS long)").alias("word_chars"),
        F.expr("cast(length(rest) - length(regexp_replace(rest, '[#*$%&|<>]', '')) AS long)").alias("n_symbols"),
        F.expr(f"cast({duplicates} AS long)").alias("n_dup_lines"), F.expr(repeated).cast("long").alias("n_repeat_words"),
        F.length("text").alias("n_chars"), F.length("rest").alias("n_rest"), F.expr(r"regexp_replace(rest, '\\p{L}+', '')").alias("rest"),
        F.expr(f"transform(array({found}), hits -> transform({common}, c -> size(filter(hits, w -> w = c))))[0]").alias("common"))
    digits, marks = F.expr("length(rest) - length(regexp_replace(rest, '[0-9]+', ''))"), F.expr("length(rest) - length(regexp_replace(rest, '[.,;:!?()\"-]+', ''))")
    space = F.col("n_chars") - F.col("word_chars")
    return counted.select(
        "doc_id", "lang", "source", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        F.array(F.col("n_chars") - F.col("n_rest"), F.col("n_rest") - F.length("rest"), digits, space, marks,
                F.length("rest") - digits - marks - space).cast("array<double>").alias("characters"),
        F.when(F.size("common") > 0, F.concat("common", F.array(F.col("n_words") - F.aggregate("common", F.lit(0), lambda a, n: a + n)))).cast("array<double>").alias("common"))


def _shares(counts: str) -> F.Column:
    total = F.aggregate(counts, F.lit(0.0), lambda a, n: a + n)
    return F.when(total > 0, F.transform(counts, lambda n: n / total))


def _distance(p: str | F.Column, q: str | F.Column) -> F.Column:
    """Jensen-Shannon distance (0 to 1) of two arrays of shares."""
    part = lambda a, m: F.when(a > 0, a * F.log2(a / m)).otherwise(0.0)
    terms = F.zip_with(p, q, lambda a, b: part(a, (a + b) / 2) + part(b, (a + b) / 2))
    return F.sqrt(F.abs(F.aggregate(terms, F.lit(0.0), lambda a, t: a + t)) / 2)


def _one_script(characters: str) -> F.Column:
    """The character classes with all letters in one."""
    return F.concat(F.array(F.get(characters, F.lit(0)) + F.get(characters, F.lit(1))), F.slice(characters, 3, len(CLASSES)))


def _references(counts: DataFrame) -> DataFrame:
    """Usual shares per language (``of``), and those of all texts in the row marked ``overall``."""
    each = lambda f, column, size: F.array(*[f(F.get(column, F.lit(i))) for i in range(size)])
    median = lambda c: F.percentile_approx(c, 0.5, 1000)
    sources = counts.where("NOT base_failed").groupBy("lang", "source").agg(
        F.count("*").alias("n"), each(median, "characters", len(CLASSES)).alias("characters"), each(F.avg, "shares", COMMON + 1).alias("shares"))
    sources = stored(sources, "quality-sources")
    usual = [F.sum("n").alias("n"), each(median, "characters", len(CLASSES)).alias("usual_characters"), each(F.avg, "shares", COMMON + 1).alias("usual_shares")]
    own = sources.where("lang IS NOT NULL").groupBy(F.col("lang").alias("of")).agg(*usual).where(F.col("n") >= LEAST_DOCUMENTS)
    found = own.withColumn("overall", F.lit(False)).unionByName(sources.agg(*usual).select(F.lit(None).cast("string").alias("of"), "*", F.lit(True).alias("overall")))
    found = found.withColumn("usual_characters", _shares("usual_characters")).withColumn("no_common", F.array(*[F.lit(0.0)] * COMMON, F.lit(1.0)))
    return stored(found.select("of", "overall", "usual_characters", "usual_shares", (WORD_LIMIT * _distance("no_common", "usual_shares")).alias("word_limit")), "quality-references")


def judged_texts(docs: DataFrame) -> DataFrame:
    """Takes doc_id, text, lang and source; returns the counts, base_failed, both distances (null if not compared) and kept."""
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counts = stored(text_counts(docs), "quality-counts").select("*", failed.alias("base_failed"), _shares("common").alias("shares"))
    counts = counts.withColumn("characters", _shares("characters"))
    usual = _references(counts)
    known = usual.where("NOT overall").select(F.col("of").alias("known"))
    counts = counts.join(F.broadcast(known), F.col("lang") == F.col("known"), "left")
    compared = counts.join(F.broadcast(usual), F.col("known").eqNullSafe(F.col("of")), "left").select(
        "*",
        F.when(F.col("word_chars") >= LEAST_CHARS, F.when(F.col("overall"), _distance(_one_script("characters"), _one_script("usual_characters")))
               .otherwise(_distance("characters", "usual_characters"))).alias("character_distance"),
        F.when(F.col("n_words") >= LEAST_WORDS, _distance("shares", "usual_shares")).alias("word_distance"))
    close = (F.coalesce("character_distance", F.lit(0.0)) <= CHARACTER_DISTANCE) & F.coalesce(F.col("word_distance") <= F.col("word_limit"), F.lit(True))
    return compared.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                           (~F.col("base_failed") & close).alias("kept"), "character_distance", "word_distance")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return judged_texts(spark.read.parquet(f"{folder}/documents.parquet"))
