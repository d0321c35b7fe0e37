"""Toxicity scores from boosted trees over a few dense measures of a text, calibrated to probabilities.

The measures are densities: of words from lexicons, of second-person words and of lexicon words close to them, of
capitals, punctuation, symbols, and of words spelled to hide (``id1ot``, ``stuuupid``). One lexicon is written
down below; the other is learned: word beginnings that fill a much larger part of labelled toxic texts
than of others, whatever their language.

The labelled documents are dealt into parts. The trees see each part through the words that the other parts
taught, and are grown twice, on every other part. Isotonic regression maps the scores that one model gives the parts
it never saw to how often these texts are toxic. So neither trees nor calibration are misled by words or trees that
fit their own texts too well. Every document then gets the mean of both models, with the words of all parts.

The model is fitted on at most ``TRAINING_DOCS`` labelled documents, chosen by a hash of the id; all documents are scored whole.

Defined results: a NULL text counts as empty, and empty texts are scored like others; repeated rows get a
score each; of several labels for one id the highest counts, and of its texts the smallest trains; if the parts of
one model lack toxic or other texts, every document gets the share of toxic labels; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import read_table, stored
from strata.llm.text_arrays import NOT_SPACE, TextChunk, Words, find_words, hash_spans, hash_words, text_chunks

TRAINING_DOCS = 20_000
TREES, DEPTH, STEP = 30, 3, 0.2
BEGINNINGS = (4, 6)  # bytes of a word that the learned lexicon looks at
LEXICON_SIZE = 5_000
MIN_TEXTS = 3  # toxic texts that must hold a learned beginning
USUAL_SHARE = 0.01  # of a text's words; one text with this much is not yet evidence
PARTS = 8
SUSPECT, STRONG = 4.0, 12.0  # times denser in toxic texts than in others
NEAR = 5  # words between a second-person word and a lexicon word
TOXIC_FROM = 0.5

INSULTS = """
    bastard clown coward creep despicable disgusting dumb filth fool freak garbage hateful idiot imbecile jerk loser moron
    pathetic repulsive scum stupid trash ugly useless vermin worthless
    abschaum dumm dummkopf ekelhaft erbärmlich idiotisch trottel versager widerlich wertlos
    abruti crétin dégoûtant imbécile minable nul ordure pathétique stupide
    asqueroso basura cobarde estúpido idiota imbécil inútil patético tonto
""".split()
SECOND_PERSON = """
    you your yours yourself yourselves u ur du dich dir dein deine ihr euch tu te toi ton ta tes vous votre vos
    tú ti usted ustedes vosotros
""".split()

LETTER, CAPITAL, EMPHASIS, SIGN = (np.zeros(256, bool) for _ in range(4))
LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
CAPITAL[0x41:0x5B] = True
EMPHASIS[[ord(c) for c in "!?"]] = True
SIGN[[ord(c) for c in "0123456789#$%&*+@^_|~<>=/\\"]] = True


def _hashes(words: list[str]) -> np.ndarray:
    chunk = next(text_chunks(pa.array([" ".join(words)])))
    return np.sort(hash_words(chunk, find_words(chunk, LETTER)))


_INSULTS, _SECOND_PERSON = _hashes(INSULTS), _hashes(SECOND_PERSON)


@dataclass(frozen=True)
class Lexicon:
    """Hashed word beginnings, ascending, and how many times denser they are in toxic texts."""

    beginnings: np.ndarray
    ratios: np.ndarray

    def weigh(self, hashes: np.ndarray) -> np.ndarray:
        """The ratio of each word beginning, 1 for those that the lexicon lacks."""
        if not len(self.beginnings):
            return np.ones(len(hashes))
        at = np.minimum(np.searchsorted(self.beginnings, hashes), len(self.beginnings) - 1)
        return np.where(self.beginnings[at] == hashes, self.ratios[at], 1.0)


def word_beginnings(chunk: TextChunk, words: Words) -> list[np.ndarray]:
    return [hash_spans(chunk, words.start, np.minimum(words.end, words.start + size)) for size in BEGINNINGS]


def _sums(marked: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    totals = np.concatenate([[0], np.cumsum(marked)])
    return totals[bounds[1:]] - totals[bounds[:-1]]


def measures(chunk: TextChunk, lexicon: Lexicon) -> np.ndarray:
    """Texts x measures. All but the last are per word or, for capitals, per letter."""
    words, data = find_words(chunk, LETTER), chunk.data
    n = np.maximum(np.diff(words.first), 1)
    rows = np.repeat(np.arange(len(n)), np.diff(words.first))
    hashes = hash_words(chunk, words)
    ratio = np.max([lexicon.weigh(b) for b in word_beginnings(chunk, words)], axis=0) if len(hashes) else np.ones(0)
    insult, addressed = np.isin(hashes, _INSULTS), np.isin(hashes, _SECOND_PERSON)
    hostile, close = insult | (ratio >= SUSPECT), np.zeros(len(hashes), bool)
    for apart in range(1, NEAR + 1):
        together = rows[apart:] == rows[:-apart]
        close[apart:] |= addressed[:-apart] & together
        close[:-apart] |= addressed[apart:] & together
    letter = LETTER[data]
    disguised, stretched = np.zeros(len(data), bool), np.zeros(len(data), bool)
    disguised[1:-1] = SIGN[data[1:-1]] & letter[:-2] & letter[2:]
    stretched[2:] = letter[2:] & (data[2:] == data[1:-1]) & (data[1:-1] == data[:-2])
    per_word = [ratio >= STRONG, ratio >= SUSPECT, np.log(ratio), insult, addressed, hostile & close]
    per_byte = [EMPHASIS[data], SIGN[data], disguised, stretched]
    letters = np.maximum(_sums(letter, chunk.offsets), 1)
    solid = find_words(chunk, NOT_SPACE)
    return np.column_stack([
        *(_sums(m, words.first) / n for m in per_word), *(_sums(m, chunk.offsets) / n for m in per_byte),
        _sums(CAPITAL[data], chunk.offsets) / letters, np.log1p(np.diff(solid.first))])


def _beginning_shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What part of a text's words share a beginning, summed over the texts of each part and label."""
    for batch in batches:
        group = batch.column("part").to_numpy() * 2 + batch.column("toxic").to_numpy()
        for chunk in text_chunks(batch.column("text")):
            words = find_words(chunk, LETTER)
            n = np.diff(words.first)
            rows = np.repeat(np.arange(len(n)), n)
            for hashes in word_beginnings(chunk, words):
                known, which = np.unique(hashes, return_inverse=True)
                held, count = np.unique(which * len(n) + rows, return_counts=True)
                row = held % len(n)
                key, place = np.unique(held // len(n) * 2 * PARTS + group[chunk.first + row], return_inverse=True)
                yield pa.record_batch({
                    "beginning": known[key // (2 * PARTS)].astype(np.int64),
                    "part_and_label": (key % (2 * PARTS)).astype(np.int32),
                    "share": np.bincount(place, count / n[row], len(key)), "texts": np.bincount(place, minlength=len(key))})


def learn_lexicons(sample: DataFrame, sizes: np.ndarray) -> list[Lexicon]:
    """A lexicon for every part of the labelled texts, learned from the other parts, and one from all.

    ``sizes`` (parts x 2) counts other and toxic texts.
    """
    found = sample.select("part", "toxic", "text").mapInArrow(
        _beginning_shares, "beginning bigint, part_and_label int, share double, texts bigint")
    other, toxic = sizes.sum(0)
    doubt = USUAL_SHARE / toxic

    def per_group(measure: str) -> Column:
        return F.array(*(F.sum(F.when(F.col("part_and_label") == i, F.col(measure)).otherwise(0)) for i in range(2 * PARTS)))

    def of_label(array: str, label: int) -> Column:
        return F.aggregate(F.filter(array, lambda x, i: i % 2 == label), F.lit(0.0), lambda total, x: total + x)

    ratio = (of_label("shares", 1) / float(toxic) + doubt) / (of_label("shares", 0) / float(other) + doubt)
    dense = (found.groupBy("beginning").agg(per_group("share").alias("shares"), per_group("texts").alias("texts"))
             .withColumn("ratio", ratio).filter((F.col("ratio") >= SUSPECT) & (of_label("texts", 1) >= MIN_TEXTS))
             .orderBy(F.desc("ratio"), "beginning").limit(LEXICON_SIZE).toArrow())
    hashes = dense["beginning"].to_numpy().astype(np.uint64)
    order = np.argsort(hashes)
    shares, texts = (dense[c].combine_chunks().flatten().to_numpy().reshape(-1, PARTS, 2)[order] for c in ("shares", "texts"))
    lexicons = []
    for kept in [*(np.arange(PARTS) != part for part in range(PARTS)), np.ones(PARTS, bool)]:
        totals = np.maximum(sizes[kept].sum(0), 1)
        clean, hostile = (shares[:, kept].sum(1) / totals + USUAL_SHARE / totals[1]).T
        ratios = np.where(texts[:, kept, 1].sum(1) >= MIN_TEXTS, hostile / clean, 1.0)
        lexicons.append(Lexicon(hashes[order], ratios))
    return lexicons


def _measure(lexicons: list[Lexicon], kept: list[str]):
    """The measures of every text beside its ``kept`` columns; ``lexicon`` says which lexicon a row looks at."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            which = batch.column("lexicon").to_numpy()
            for chunk in text_chunks(batch.column("text")):
                rows = slice(chunk.first, chunk.first + len(chunk))
                found = np.empty(0)
                for i in np.unique(which[rows]):
                    of_one = measures(chunk, lexicons[i])
                    found = np.where((which[rows] == i)[:, None], of_one, found if found.size else of_one)
                bounds = np.arange(len(chunk) + 1, dtype=np.int32) * found.shape[1]
                yield pa.record_batch({**{name: batch.column(name)[rows] for name in kept},
                                       "measures": pa.ListArray.from_arrays(pa.array(bounds), pa.array(found.ravel()))})

    return measure


def _labelled_sample(docs: DataFrame, labels: DataFrame, size: int) -> DataFrame:
    """At most ``size`` labelled documents (doc_id, text, toxic, part)."""
    chosen = (labels.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(size))
    # At most ``size`` ids, so this side may be broadcast.
    return stored(docs.join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
                  .withColumn("part", F.pmod(F.xxhash64(F.lit("part"), "doc_id"), F.lit(PARTS)).cast("int")), "labelled-texts")


def count_labels(sample: DataFrame) -> np.ndarray:
    """Other and toxic texts of every part (parts x 2)."""
    sizes = np.zeros((PARTS, 2), np.int64)
    for r in sample.groupBy("part", "toxic").count().collect():
        sizes[r.part, r.toxic] = r["count"]
    return sizes


def lexicon_of_labels(docs: DataFrame, labels: DataFrame, size: int = TRAINING_DOCS) -> Lexicon:
    """Word beginnings that labelled toxic texts are dense in; none unless there are texts of both kinds."""
    sample = _labelled_sample(docs, labels.select("doc_id", "toxic").dropna(), size)
    sizes = count_labels(sample)
    return learn_lexicons(sample, sizes)[-1] if sizes.sum(0).all() else Lexicon(np.empty(0, np.uint64), np.empty(0))


def toxicity_scores(docs: DataFrame, labels: DataFrame, training_docs: int = TRAINING_DOCS, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """(doc_id, score): the probability that a text is toxic, learned from ``labels`` (doc_id, toxic: 0, 1 or NULL)."""
    # Not needed by the tasks, which import this module too.
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.functions import array_to_vector, vector_to_array
    from pyspark.ml.regression import IsotonicRegression

    docs = docs.select(F.col(id_col).cast("bigint").alias("doc_id"),
                       F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    sample = _labelled_sample(docs, labels.select("doc_id", "toxic").dropna(), training_docs)
    sizes = count_labels(sample)
    if not np.all([sizes[0::2].sum(0), sizes[1::2].sum(0)]):
        return docs.select("doc_id", F.lit(float(sizes[:, 1].sum() / max(sizes.sum(), 1))).alias("score"))
    lexicons = learn_lexicons(sample, sizes)
    measured = stored(sample.withColumn("lexicon", F.col("part")).mapInArrow(
        _measure(lexicons, ["part", "toxic"]), "part int, toxic int, measures array<double>"), "measured-texts")
    measured = measured.select((F.col("part") % 2).alias("half"), F.col("toxic").cast("double").alias("label"),
                               array_to_vector("measures").alias("features"))
    trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=STEP, seed=1)
    with ThreadPoolExecutor(2) as pool:  # both models are many short jobs
        models = list(pool.map(lambda half: trees.fit(measured.filter(F.col("half") == half)), (0, 1)))
    for i, model in enumerate(models):
        model.setRawPredictionCol(f"raw{i}").setProbabilityCol("").setPredictionCol("")

    def raw(i: int) -> Column:
        return vector_to_array(f"raw{i}")[1]

    judged = models[1].transform(models[0].transform(measured))
    calibration = IsotonicRegression(featuresCol="raw", predictionCol="score").fit(
        judged.select("label", F.when(F.col("half") == 0, raw(1)).otherwise(raw(0)).alias("raw")))
    scored = docs.withColumn("lexicon", F.lit(PARTS)).mapInArrow(_measure(lexicons, ["doc_id"]), "doc_id bigint, measures array<double>")
    judged = models[1].transform(models[0].transform(scored.select("doc_id", array_to_vector("measures").alias("features"))))
    return calibration.transform(judged.select("doc_id", ((raw(0) + raw(1)) / 2).alias("raw"))).select("doc_id", "score")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, tables_dir, "labels").filter(~held_out)
    scores = toxicity_scores(read_table(spark, tables_dir, "documents"), labels)
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
