"""Quality rules: repetition counts, and how far a text strays from its language.

A text's characters and common words are counted and compared with the mean
text of its language by the Jensen-Shannon distance. Everything runs in Spark's
own expressions. Words are what white space parts, unchanged.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.tables import read_table
from cohortkit.session import stored

# Function words that make up much of any text in English, German, French and Spanish.
COMMON_WORDS = sorted(set("""
the of and to in is that it for on was with as be
der die und das den von zu mit sich des auf für ist nicht
le la les des et un une du est que dans pour qui pas
el los las y del se por con una no su al como más
""".split()))
CHARACTER_CLASSES = {"upper": "[A-Z]", "digit": "[0-9]", "symbol": "[#*$%&|<>]"}
# A language needs this share of all documents to have a reference of its own, so there are at most 1,000.
LEAST_SHARE = 0.001
# Texts whose common words are this near to those of their language are never unlike it, however long they are.
NEAR_WORDS = 0.15


def split_words(text: Column) -> Column:
    """The words between ASCII white space, in order."""
    for space in "\t\n\x0b\f\r":
        text = F.replace(text, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def _without_first(array: str, n: int) -> Column:
    return F.slice(array, n + 1, F.greatest(F.size(array) - n, F.lit(0)))


def _run_hashes(rows: DataFrame) -> DataFrame:
    """`rows` with `hashes`, those of the words, replaced by those of every run of five, `runs`.

    Word hashes are shifted by their place in the run and combined: first two
    neighbours, then two pairs, then the fifth word.
    """

    def combined(places: int):
        return lambda a, b: F.shiftleft(a, places).bitwiseXOR(b)

    others = [name for name in rows.columns if name != "hashes"]
    rows = rows.select(*others, "hashes", F.zip_with("hashes", _without_first("hashes", 1), combined(1)).alias("pairs"))
    rows = rows.select(*others, "hashes", F.zip_with("pairs", _without_first("pairs", 2), combined(2)).alias("fours"))
    fours = F.slice("fours", 1, F.greatest(F.size("fours") - 4, F.lit(0)))
    return rows.select(*others, F.zip_with(fours, _without_first("hashes", 4), combined(1)).alias("runs"))


def repeated_words(runs: Column) -> Column:
    """How many words lie in runs of five that occur twice or more in a text."""
    return F.when(F.size(F.array_distinct(runs)) < F.size(runs), _covered(runs, 5)).otherwise(F.lit(0)).cast("bigint")


def _covered(hashes: Column, window: int) -> Column:
    """Words covered by the windows whose hash another window shares."""

    def repeated(pairs: Column) -> Column:
        def has_twin(pair: Column, i: Column) -> Column:
            twin = (pair["hash"] == F.get(pairs, i - 1)["hash"], pair["hash"] == F.get(pairs, i + 1)["hash"])
            return F.coalesce(twin[0], F.lit(False)) | F.coalesce(twin[1], F.lit(False))

        return F.sort_array(F.transform(F.filter(pairs, has_twin), lambda pair: pair["at"]))

    def total(starts: Column) -> Column:
        # Each window adds its words up to the start of the next one.
        steps = F.transform(starts, lambda at, i: F.least(F.lit(window), F.coalesce(F.get(starts, i + 1) - at, F.lit(window))))
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    # A one-element array gives its element a name, so that it is computed once.
    pairs = F.sort_array(F.transform(hashes, lambda value, i: F.struct(value.alias("hash"), i.alias("at"))))
    positions = F.transform(F.array(pairs), repeated)
    return F.get(F.transform(positions, total), F.lit(0))


def divergence(a: Column, b: Column) -> Column:
    """Jensen-Shannon distance of two distributions, from 0 (equal) to 1 (nothing in common)."""

    def part(x: Column, y: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(F.lit(0.0))

    bits = F.aggregate(F.zip_with(a, b, lambda x, y: (part(x, y) + part(y, x)) / 2), F.lit(0.0), lambda s, x: s + x)
    return F.sqrt(F.greatest(bits, F.lit(0.0)))


def _features(documents: DataFrame) -> DataFrame:
    """Counts of each document, and its two histograms as shares."""
    text = F.coalesce("text", F.lit(""))
    rows = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("lang").cast("string").alias("lang"), text.alias("text"))
    lines = F.filter(F.split("text", "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    classes = [F.regexp_count("text", F.lit(chars)).cast("bigint").alias(name) for name, chars in CHARACTER_CLASSES.items()]
    repeated_lines = (F.size(lines) - F.size(F.array_distinct(lines))).cast("bigint").alias("n_dup_lines")
    rows = rows.select("doc_id", "lang", split_words(F.col("text")).alias("words"), repeated_lines, *classes)
    rows = rows.select(
        "doc_id",
        "lang",
        F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        "n_dup_lines",
        *CHARACTER_CLASSES,
        # Each common word between spaces of its own, so that removing it counts it.
        F.concat(F.lit(" "), F.array_join(F.filter("words", lambda word: word.isin(COMMON_WORDS)), "  "), F.lit(" ")).alias("common"),
        F.transform("words", lambda word: F.xxhash64(word)).alias("hashes"),
    )
    counted = _run_hashes(rows).withColumn("n_repeat_words", repeated_words(F.col("runs"))).drop("runs")
    found = [F.length("common") - F.length(F.replace("common", F.lit(f" {word} "), F.lit(""))) for word in COMMON_WORDS]
    words = [(n / F.lit(len(word) + 2)).cast("bigint") for n, word in zip(found, COMMON_WORDS, strict=True)]
    rest = F.col("word_chars") - reduce(Column.__add__, map(F.col, CHARACTER_CLASSES))

    def shares(counts: list[Column], total: Column) -> Column:
        return F.array(*(F.coalesce(F.try_divide(count.cast("double"), total), F.lit(0.0)) for count in counts))

    return counted.select(
        "doc_id",
        "lang",
        "n_words",
        "word_chars",
        F.col("symbol").alias("n_symbols"),
        "n_dup_lines",
        "n_repeat_words",
        shares([*map(F.col, CHARACTER_CLASSES), rest], F.col("word_chars")).alias("characters"),
        shares([*words, F.col("n_words") - reduce(Column.__add__, words)], F.col("n_words")).alias("common_words"),
    )


def _references(features: DataFrame, min_words: int) -> DataFrame:
    """The mean histograms of each language, and of all documents under a null language."""

    def mean(name: str, size: int) -> Column:
        return F.array(*(F.avg(F.get(name, F.lit(i))) for i in range(size)))

    # Every document counts once, however long, so that a few huge ones don't set the standard.
    judged = features.where(F.col("n_words") >= min_words)
    means = [mean("characters", len(CHARACTER_CLASSES) + 1), mean("common_words", len(COMMON_WORDS) + 1)]
    grouped = judged.where(F.col("lang").isNotNull()).groupBy("lang").agg(F.count(F.lit(1)).alias("n"), *(m.alias(f"mean_{i}") for i, m in enumerate(means)))
    whole = judged.agg(F.count(F.lit(1)).alias("n"), *(m.alias(f"mean_{i}") for i, m in enumerate(means)))
    least = whole.select((F.col("n") * LEAST_SHARE).alias("least"))
    return grouped.join(F.broadcast(least), F.col("n") >= F.col("least")).drop("least").unionByName(whole.withColumn("lang", F.lit(None).cast("string")))


def judge_quality(
    documents: DataFrame,
    min_words: int = 10,
    max_repeat_percent: int = 20,
    min_words_judged: int = 30,
    max_character_distance: float = 0.3,
    max_word_ratio: float = 1.6,
) -> DataFrame:
    """Counts and verdict of every document, one row per row.

    base_failed: under `min_words` words, or over `max_repeat_percent` of the
    words in repeated five-word runs. kept: not failed, and both distances from
    the language within their limits. Texts under `min_words_judged` words are
    too short for a distribution and pass that test. A document without a
    language, or in a rare one, is compared with all documents. Null texts count
    as empty.

    Short texts hold few common words, so their word distance is larger by
    chance: it falls with the square root of the length. The limit is
    `max_word_ratio` times what is usual in the language for a text as long. A
    text without any common word fails at every length, unless its language
    does without them too. All documents together have no usual distance, as
    they mix languages: what is compared with them fails only without any common
    word, and not at all if it names a rare language, which may have others.
    """
    features = stored(_features(documents), "quality-features")
    references = F.broadcast(_references(features, min_words_judged))
    known = references.where(F.col("lang").isNotNull()).select("lang", F.col("mean_0").alias("own_0"), F.col("mean_1").alias("own_1"))
    whole = references.where(F.col("lang").isNull()).select("mean_0", "mean_1")
    joined = features.join(known, "lang", "left").join(F.broadcast(whole))
    distances = [divergence(F.col(name), F.coalesce(f"own_{i}", f"mean_{i}")) for i, name in enumerate(["characters", "common_words"])]
    repeats = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    judged = joined.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        ((F.col("n_words") < min_words) | repeats).alias("base_failed"),
        distances[0].alias("character_distance"),
        distances[1].alias("word_distance"),
        "lang",
        F.col("own_1").isNotNull().alias("has_reference"),
        (F.get("common_words", F.lit(len(COMMON_WORDS))) == 1).alias("no_common_word"),
    )
    judged = stored(judged, "quality-distances")
    scaled = F.col("word_distance") * F.sqrt("n_words")
    usual = judged.where(F.col("has_reference") & (F.col("n_words") >= min_words_judged)).groupBy("lang").agg(F.percentile_approx(scaled, 0.5).alias("usual"))
    judged = judged.join(F.broadcast(usual), "lang", "left")
    unusual = F.coalesce(scaled > max_word_ratio * F.col("usual"), F.lit(False))
    wordless = F.col("no_common_word") & (F.col("has_reference") | F.col("lang").isNull())
    far = (F.col("word_distance") > NEAR_WORDS) & (unusual | wordless)
    near = (F.col("character_distance") <= max_character_distance) & ~far
    kept = ~F.col("base_failed") & ((F.col("n_words") < min_words_judged) | F.coalesce(near, F.lit(True)))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        kept.alias("kept"), "character_distance", "word_distance",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdicts of all documents."""
    return judge_quality(read_table(spark, data_dir, "documents"))
