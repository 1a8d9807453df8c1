"""Quality rules that compare a text's make-up with that of its language.

Every text gives two histograms: its characters by class, and its words by the
language whose common words they are.  The references are the same histograms
over all texts of a language.  A text is kept if, for some language, the
Jensen-Shannon distance of both histograms stays below a bound that is wider
for shorter texts, whose shares vary more by chance.  Everything here is a
DataFrame expression.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glowgrid.llm.tables import stored
from glowgrid.sources.tables import table

#: Common words of four languages.
COMMON_WORDS = {
    "en": "the of and to in a is that it for on was as with be by are this from or an at not have".split(),
    "de": "der die und den das von zu mit sich des auf für ist im dem nicht ein eine als auch ich er".split(),
    "fr": "le les et des du une que est pour qui dans par sur au pas plus ce il avec sont ne se".split(),
    "es": "el los y del las por con para una su al lo como más o pero sus es se no que un".split(),
}
#: Characters of each class; small letters and the letters of other scripts are the rest.
CLASSES = {"capitals": "A-Z", "digits": "0-9", "marks": r".,;:!?'\"()\-", "symbols": r"#*$%&|<>"}
BLANKS = " \t\n\x0b\f\r"
#: Least words for a verdict by distance; shorter texts fail the rule on length.
LEAST_WORDS = 50
#: A language has a reference from so many texts on; fewer could be junk under a tag of its own.
LEAST_TEXTS = 20
#: Texts are compared with so many languages in one pass; further ones take further passes over the counts.
LANGUAGES = 16
#: Largest sum of both distances for a very long text; SLACK / sqrt(words) is added.
LARGEST_DISTANCE = 0.36
SLACK = 0.9


def _total(columns: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, columns)


def _among(words: list[str]):
    return lambda w: w.isin([*words, *(w.capitalize() for w in words)])


def measures(docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` without ``text``, and the counts that the rules use.

    Null text counts as empty.  Windows of three words are compared by sorting
    one number for each, the window's hash with its place in the lowest bits;
    where neighbours have the same hash, the words themselves decide.
    """
    own = [c for c in docs.columns if c != "text"]
    text = F.coalesce("text", F.lit(""))
    bare = F.btrim(text, F.lit(BLANKS))
    split = docs.select(
        *own, F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, r"[ \t-\r]+")).alias("words"),
        F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != "").alias("lines"),
        F.regexp_replace(text, r"[a-z \t-\r\x{80}-\x{10ffff}]+", "").alias("signs"))
    words, size = F.col("words"), F.size("words")
    counted = split.select(
        *own, "words", size.cast("long").alias("n_words"), F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        *[F.length(F.regexp_replace("signs", f"[^{signs}]+", "")).cast("long").alias(f"in_{name}") for name, signs in CLASSES.items()],
        F.filter("words", _among(sorted({w for some in COMMON_WORDS.values() for w in some}))).alias("common"),
        (F.pow(F.lit(2), F.ceil(F.log2(size + F.lit(2)))).cast("long") - 1).alias("low"))
    low = F.col("low")
    hashed = counted.withColumn("runs", F.when(size >= 3, F.transform(F.sequence(F.lit(0), size - 3), lambda i: F.xxhash64(
        words[i], words[i + 1], words[i + 2]).bitwiseOR(low) - low + i)).otherwise(F.array().cast("array<long>")))
    ordered = hashed.withColumn("runs", F.sort_array("runs"))
    runs = F.col("runs")

    def same(x: Column, y: Column) -> Column:
        a, b = x.bitwiseAND(low).cast("int"), y.bitwiseAND(low).cast("int")
        return (x.bitwiseOR(low) == y.bitwiseOR(low)) & (words[a] == words[b]) & (words[a + 1] == words[b + 1]) & (words[a + 2] == words[b + 2])

    again = F.filter(runs, lambda x, i: ((i > 0) & same(x, F.get(runs, i - 1))) | ((i < F.size(runs) - 1) & same(x, F.get(runs, i + 1))))
    places = F.sort_array(F.transform(again, lambda x: x.bitwiseAND(low).cast("int")))
    covered = F.aggregate(places, F.struct(F.lit(-3).alias("last"), F.lit(0).alias("sum")), lambda s, x: F.struct(
        x.alias("last"), (s["sum"] + F.least(F.lit(3), x - s["last"])).alias("sum")), lambda s: s["sum"])
    classes = [F.col(f"in_{name}") for name in CLASSES]
    known = [F.size(F.filter("common", _among(some))) for some in COMMON_WORDS.values()]
    return ordered.select(
        *own, "n_words", "word_chars", F.col("in_symbols").alias("n_symbols"), "n_dup_lines", covered.cast("long").alias("n_repeat_words"),
        F.array(*[c.cast("double") for c in [*classes, F.col("word_chars") - _total(classes)]]).alias("characters"),
        F.array(*[c.cast("double") for c in [*known, F.col("n_words") - F.size("common")]]).alias("kinds"))


def references(measured: DataFrame, lang: str = "lang") -> list[tuple[list[float], list[float]]]:
    """Character and word histograms, as shares, of each language with ``LEAST_TEXTS`` texts or more."""
    sums = [F.sum(F.col(c)[i]).alias(f"{c}_{i}") for c, n in (("characters", len(CLASSES) + 1), ("kinds", len(COMMON_WORDS) + 1))
            for i in range(n)]
    rows = (measured.where((F.col("n_words") >= LEAST_WORDS) & F.col(lang).isNotNull()).groupBy(lang)
            .agg(F.count("*").alias("texts"), *sums).where(F.col("texts") >= LEAST_TEXTS).collect())
    out = []
    for row in rows:
        parts = [[row[f"{c}_{i}"] for i in range(n)] for c, n in (("characters", len(CLASSES) + 1), ("kinds", len(COMMON_WORDS) + 1))]
        out.append(tuple([x / max(1.0, sum(part)) for x in part] for part in parts))
    return out


def distance(counts: Column, shares: list[float]) -> Column:
    """Jensen-Shannon distance (0 to 1) between an array of counts and fixed shares."""
    total = F.greatest(F.lit(1.0), F.aggregate(counts, F.lit(0.0), lambda s, x: s + x))

    def part(x: Column, ref: Column) -> Column:
        own = x / total
        middle = (own + ref) / 2
        return F.when(own > 0, own * F.log2(own / middle)).otherwise(0.0) + F.when(ref > 0, ref * F.log2(ref / middle)).otherwise(0.0)

    parts = F.zip_with(counts, F.array(*map(F.lit, shares)), part)
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(parts, F.lit(0.0), lambda s, x: s + x) / 2))


def judge(measured: DataFrame, reference: list[tuple[list[float], list[float]]]) -> DataFrame:
    """Add the distances to the nearest language, ``base_failed`` and ``kept``.

    Without any reference, only the rules on length and repetition decide.
    """
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    found, some = measured, reference or [([0.0] * (len(CLASSES) + 1), [0.0] * (len(COMMON_WORDS) + 1))]
    for at in range(0, len(some), LANGUAGES):
        pairs = F.array(*[F.struct(distance(F.col("characters"), a).alias("characters"), distance(F.col("kinds"), b).alias("kinds"))
                          for a, b in some[at:at + LANGUAGES]])
        nearest = F.array_min(F.transform(pairs, lambda p: F.struct((p["characters"] + p["kinds"]).alias("sum"), p["characters"], p["kinds"])))
        # stored between passes, so that the plan doesn't grow with the number of languages
        found = stored(found, "nearest").withColumn("nearest", F.least("nearest", nearest)) if at else found.withColumn("nearest", nearest)
    bound = LARGEST_DISTANCE + SLACK / F.sqrt(F.greatest(F.lit(1), F.col("n_words")))
    fits = F.col("nearest.sum") <= bound if reference else F.lit(True)
    return found.withColumns({"base_failed": failed, "kept": ~failed & fits, "character_distance": F.col("nearest.characters"),
                              "word_distance": F.col("nearest.kinds")}).drop("nearest")


def quality(docs: DataFrame) -> DataFrame:
    """Counts, distances and verdict for each row of ``docs`` (doc_id, lang, text).

    References are made twice: of all texts that pass the rules on length and
    repetition, then of those that the first references keep, so that junk
    doesn't blur them.
    """
    measured = stored(measures(docs), "measures")
    first = judge(measured, references(measured.where("100 * n_repeat_words <= 50 * n_words")))
    return judge(measured, references(first.where("kept")))


def quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts, distances and verdict for every document."""
    return quality(table(spark, base_dir, "documents").select("doc_id", "lang", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "character_distance", "word_distance")
