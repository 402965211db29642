"""Tell well-formed texts from junk by thresholds that follow the data.

Each text gets a few rates, such as symbols per letter.  What is usual differs
by language and source, so a quantile sketch for each of these groups sets the
limit of each rate; small groups use the merged sketches of their language.
Everything is a built-in Spark function.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens import session

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
FEWEST_WORDS = 50
MOST_REPEATED_PERCENT = 50
#: Rates with a limit, and by how much a text may exceed the median at least.  One
#: repeated line in a short text makes up to 0.3.
RATES = {"symbol_rate": 0.05, "duplicate_line_rate": 0.3, "repeat_rate": 0.3, "word_length": 3.0}
#: A limit lies so many times the distance from the lower quartile to the median
#: beyond the latter.  Junk has high rates, so it moves neither much until it makes
#: up half of a group.
REACH = 8.0
#: Groups with fewer texts are judged by their whole language.
FEWEST_TEXTS = 100


def _letters(text: Column) -> Column:
    return F.length(F.regexp_replace(text, SPACE, ""))


def measure(docs: DataFrame) -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines
    with a word, equal to an earlier line) and ``n_repeat_words`` (words in
    three-word windows that the text holds more than once).  Null texts count
    as empty.  Columns of the same names are replaced.  Write the result out
    before filtering by it: Spark would otherwise measure again for each filter."""
    added = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    docs = docs.drop(*added, "__words", "__lines", "__windows").withColumns({
        "__words": F.filter(F.split(text, SPACE), lambda x: x != ""), "__lines": lines,
        "word_chars": _letters(text).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).cast("long")})
    hashed = F.expr("""transform(sequence(0, greatest(size(__words) - 3, 0)), i -> struct(
        xxhash64(get(__words, i), get(__words, i + 1), get(__words, i + 2)) as key, i as at))""")
    docs = docs.withColumns({
        "__windows": F.sort_array(F.when(F.size("__words") >= 3, hashed)),
        "n_words": F.size("__words").cast("long"),
        "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long")})
    repeated = F.expr("""size(array_distinct(flatten(transform(
        filter(__windows, (x, i) -> x.key <=> get(__windows, i - 1).key or x.key <=> get(__windows, i + 1).key),
        x -> array(x.at, x.at + 1, x.at + 2)))))""")
    return docs.withColumn("n_repeat_words", F.coalesce(F.when(F.size("__windows") > 1, repeated), F.lit(0)).cast("long")).drop("__words", "__lines", "__windows")


def _rates() -> dict[str, Column]:
    words = F.greatest("n_words", F.lit(1))
    return {"symbol_rate": F.col("n_symbols") / F.greatest("word_chars", F.lit(1)), "duplicate_line_rate": F.col("n_dup_lines") / words * 10,
            "repeat_rate": F.col("n_repeat_words") / words, "word_length": F.col("word_chars") / words}


def judge(measured: DataFrame) -> DataFrame:
    """Add ``base_failed`` (too few words, or mostly repetition) and ``kept``.

    A text is kept if it passes these fixed rules and none of its rates is
    beyond the limit of its ``lang`` and ``source``.  Null languages and sources
    are groups of their own.  ``measured`` is read three times: pass a table
    from ``measure``, without the texts, that is written out.
    """
    failed = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    docs = measured.drop("base_failed", "kept").withColumn("base_failed", failed)
    sketches = (docs.where(~F.col("base_failed")).select("lang", "source", *(c.alias(n) for n, c in _rates().items()))
                .groupBy("lang", "source").agg(F.count("*").alias("texts"), *(F.kll_sketch_agg_double(n).alias(n) for n in RATES)))
    by_language = sketches.groupBy("lang").agg(*(F.kll_merge_agg_double(n).alias(f"all_{n}") for n in RATES))
    limit = lambda sketch, least: F.expr(f"""kll_sketch_get_quantile_double({sketch}, 0.5D) + {least} + {REACH} *
        (kll_sketch_get_quantile_double({sketch}, 0.5D) - kll_sketch_get_quantile_double({sketch}, 0.25D))""")
    limits = (sketches.withColumnRenamed("lang", "own").join(by_language, F.col("own").eqNullSafe(F.col("lang"))).drop("lang")
              .select(F.col("own").alias("__lang"), F.col("source").alias("__source"),
                      *(F.when(F.col("texts") >= FEWEST_TEXTS, limit(n, least)).otherwise(limit(f"all_{n}", least)).alias(f"__{n}") for n, least in RATES.items())))
    usual = F.lit(True)
    for name, rate in _rates().items():
        usual &= F.coalesce(rate <= F.col(f"__{name}"), F.lit(True))
    same = docs["lang"].eqNullSafe(F.col("__lang")) & docs["source"].eqNullSafe(F.col("__source"))
    return docs.join(limits, same, "left").withColumn("kept", ~F.col("base_failed") & usual).drop("__lang", "__source", *(f"__{n}" for n in RATES))


def text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document and whether it is worth keeping."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "lang", "source", "text")
    measured = session.materialize(measure(docs).drop("text"), "text-measures")
    return judge(measured).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
