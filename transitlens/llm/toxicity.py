"""Score texts for toxicity after undoing obfuscated spelling.

Labelled texts teach which words and word beginnings mark toxic texts, and how
letters follow each other.  Words spelt with digits and symbols for letters,
with letters set apart or repeated, pass through a noisy channel: each
character may stand for several letters, and the Viterbi path under the letter
model restores the word before it is looked up.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens import session

#: Marks kept, by how strong their evidence is, and letter sequences, by how often they
#: occur; a rarer sequence counts as one not seen.
MARKS, SEQUENCES = 20_000, 200_000
#: Share of toxic texts among those with a mark, at least.
PRECISION = 0.9
THRESHOLD = 0.7
#: Texts without a strong mark score below this, in the order of their weaker ones.
UNMARKED = 0.5
#: Longer words are decoded each time they occur.
REMEMBERED_LENGTH = 64
#: Letters that a character may stand for besides itself.
LOOKS_LIKE = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "(": "c"}
#: Log probability of a letter being disguised, and of a disguise meant as such.
DISGUISED, PLAIN = -1.0, -6.0

WORD = re.compile(r"[^\W_]+")
#: Four or more single characters with a space or mark between them.
SPACED = re.compile(r"(?<![^\W_])(?:[^\W_][ .\-_*]){3,}[^\W_](?![^\W_])")
#: A disguise next to a letter, or a letter three times in a row.
ODD = re.compile(r"[^\W\d_][0134578@$!|+(9]|[0134578@$!|+(9][^\W\d_]|([^\W\d_])\1\1")
RUNS = re.compile(r"(.)\1*", re.S)


def marks(words: set[str]) -> set[str]:
    """Words and, marked by a star, their first four and five letters."""
    return words | {w[:n] + "*" for w in words for n in (4, 5) if len(w) > n}


@dataclass
class Model:
    """Marks with the share of toxic texts among those that have them, counts of
    letters after two others, and by how much weaker marks change the log odds."""

    marks: dict[str, float]
    letters: dict[str, int]
    hints: dict[str, float] = field(default_factory=dict)
    prior: float = 0.0
    restored: dict[str, str] = field(default_factory=dict)

    def follows(self, before: str, letter: str) -> float:
        seen, whole = self.letters.get(before + letter, 0), self.letters.get(before, 0)
        return math.log((seen + 0.01) / (whole + 1))

    def restore(self, word: str) -> str:
        """The likeliest plain spelling of an obfuscated word."""
        if len(word) > REMEMBERED_LENGTH:
            return self._decode(word)
        if word not in self.restored:
            if len(self.restored) > 100_000:
                self.restored.clear()
            self.restored[word] = self._decode(word)
        return self.restored[word]

    def _decode(self, word: str) -> str:
        """The Viterbi path: the best way to each last two letters, which points
        to the way before it."""
        paths = {"^^": (0.0, None)}
        for run in RUNS.finditer(word):
            shown, length = run[1], len(run[0])
            options = [(shown, PLAIN if shown in LOOKS_LIKE else 0.0), *((x, DISGUISED) for x in LOOKS_LIKE.get(shown, ""))]
            best = {}
            for before, (score, way) in paths.items():
                for letter, cost in options:
                    for times in {1, min(length, 2)}:
                        state, total = before, score + cost
                        for _ in range(times):
                            total += self.follows(state, letter)
                            state = state[1] + letter
                        if total > best.get(state, (-math.inf,))[0]:
                            best[state] = total, (way, letter * times)
            paths = best
        way = paths[max(paths, key=lambda s: paths[s][0] + self.follows(s, "$"))][1]
        letters = []
        while way:
            way, last = way
            letters.append(last)
        return "".join(reversed(letters))

    def words(self, text: str) -> set[str]:
        """Lower-case words of a text, with obfuscated ones restored as well."""
        text = text.lower()
        words = set(WORD.findall(text))
        if ODD.search(text):
            words |= {self.restore(w.strip(".,;:?\"'")) for w in set(text.split()) if ODD.search(w)}
        for spaced in SPACED.findall(text):
            words.add(self.restore(re.sub(r"[ .\-_*]", "", spaced)))
        return words

    def score(self, text: str) -> float:
        """The share of the strongest mark; without one, the evidence of all weaker
        marks, damped since words of a text do not come independently."""
        held = marks(self.words(text))
        if strong := held & self.marks.keys():
            return max(self.marks[m] for m in strong)
        hints = [self.hints[m] for m in held & self.hints.keys()]
        odds = self.prior + math.fsum(hints) / math.sqrt(len(hints) + 1)
        return UNMARKED / (1 + math.exp(-max(-30.0, min(30.0, odds))))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts with each mark, by label; and letters after two others."""
    toxic, clean, held, letters = Counter(), Counter(), Counter(), Counter()
    for batch in batches:
        for text, label in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
            words = set(WORD.findall((text or "").lower()))
            (toxic if label else clean).update(marks(words))
            held.update(words)
    for word, texts in held.items():
        padded = f"^^{word}$"
        for k in range(2, len(padded)):
            letters[padded[k - 2 : k + 1]] += texts
            letters[padded[k - 2 : k]] += texts
    rows = [(m, False, toxic[m], clean[m]) for m in toxic.keys() | clean.keys()] + [(x, True, n, 0) for x, n in letters.items()]
    yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows) if rows else [[]] * 4, (pa.string(), pa.bool_(), pa.int64(), pa.int64()))],
                                     ["mark", "is_letters", "toxic", "clean"])


def learn(docs: DataFrame, labels: DataFrame, training: Column) -> Model:
    """Fit a model to all labelled documents for which ``training``, a condition on their
    ``doc_id``, holds.

    Equal texts count once, and each is shuffled once: labels meet their hashes.  A mark needs evidence that chance would not give to any of all
    words tried."""
    labels = labels.where(training & F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    docs = docs.where(training).select("doc_id", "text", F.xxhash64("text").alias("same"))
    known = session.materialize(docs.select("doc_id", "same").join(labels, "doc_id").groupBy("same").agg(F.max("toxic").cast("int").alias("toxic")), "labelled")
    texts = docs.groupBy("same").agg(F.first("text").alias("text")).join(known, "same")
    counts = texts.select("text", "toxic").mapInArrow(_count, "mark string, is_letters boolean, toxic long, clean long").groupBy("mark", "is_letters").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).cache()
    sizes = known.agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")).first()
    prior = ((sizes.toxic or 0) + 1) / (sizes.n + 2)
    likely = (F.col("toxic") + prior / 2) / (F.col("toxic") + F.col("clean") + 0.5)
    evidence = F.col("toxic") * F.log(likely / prior) + F.col("clean") * F.log((1 - likely) / (1 - prior))
    tried = counts.where("not is_letters").count()
    ranked = counts.where(~F.col("is_letters")).withColumns({"likely": likely, "evidence": evidence})
    strong = (F.col("likely") >= PRECISION) & (F.col("evidence") >= math.log(tried + 1))
    found = ranked.where(strong).orderBy(F.desc("evidence"), "mark").limit(MARKS).collect()
    weak = ranked.where(~strong).orderBy(F.desc("evidence"), "mark").limit(MARKS).collect()
    letters = counts.where("is_letters").orderBy(F.desc("toxic"), "mark").limit(SEQUENCES).collect()
    counts.unpersist()
    session.release(known)

    def odds(share: float) -> float:
        return math.log(share / (1 - share))

    return Model({r.mark: r.likely for r in found}, {r.mark: r.toxic for r in letters},
                 {r.mark: odds(r.likely) - odds(prior) for r in weak}, odds(prior))


def score_toxicity(docs: DataFrame, model: Model, threshold: float = THRESHOLD) -> DataFrame:
    """Documents with ``score`` (0 to 1) and ``predicted`` (1 from ``threshold``
    on).  Null and empty texts have the lowest score.  Columns of the same names
    are replaced."""
    docs = docs.drop("score", "predicted")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(text or "") for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64()), pa.array([int(s >= threshold) for s in scores], pa.int32())],
                                             [*batch.schema.names, "score", "predicted"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(score, f"{schema}, score double, predicted int")


def held_out() -> Column:
    """Whether a document is kept from learning, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from two thirds of the labels."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    model = learn(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"), ~held_out())
    return score_toxicity(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")
