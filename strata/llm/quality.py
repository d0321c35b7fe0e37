"""Quality and toxicity classifier trained from overlapping heuristic labellers.

Several cheap rules vote on every document, or abstain. For junk, each rule looks for every kind of it, but by other
signs; for toxicity there are lists of English insults and, where some documents are annotated, a lexicon of word
beginnings that the toxic ones among them are dense in. The annotations themselves are one more labeller, which
abstains on most documents. Expectation-maximisation over the counts of vote patterns (a small
table, whatever the corpus size) estimates how accurate each labeller is and turns votes into posterior
labels. Those alone train a linear scorer over hashed word beginnings and writing-style marks, which decides every document.

The scorer is fitted on at most ``TRAINING_DOCS`` documents, chosen by the hash of id and text, and the lexicon is learned
from at most as many annotated ones. Votes, accuracies and decisions cover all documents.

Defined results: NULL texts, empty ones and those of white space alone get no votes, score 0 and are kept; texts
without letters are judged by their signs. Repeated rows each get a score; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import read_table, stored
from strata.llm.text_arrays import NOT_SPACE, TextChunk, find_words, hash_spans, hash_words, mix, text_chunks
from strata.llm.toxicity import SUSPECT, Lexicon, lexicon_of_labels

TRAINING_DOCS = 10_000
FEATURES = 1 << 16
MIN_SHARE = 0.001  # of the training documents that must hold a feature
BEGINNING_BYTES = 4  # of a word; words of one family share it
# A beginning marks a document when it starts at least this share and this number of its words. Any
# long text holds most beginnings once; what it keeps returning to tells it from others.
FREQUENT = ((0.0075, 1), (0.01, 2))
ABSTAIN = -1
REJECT_FROM = 0.3
TARGETS = ("junk", "toxic")

# English insults in three lists, which vote independently of each other, and common words that tell texts in
# other languages.
INSULTS = (
    ("bastard", "clown", "coward", "creep", "fool", "freak", "idiot", "imbecile", "jerk", "loser", "moron"),
    ("despicable", "disgusting", "dumb", "hateful", "pathetic", "repulsive", "stupid", "ugly"),
    ("filth", "garbage", "scum", "trash", "useless", "vermin", "worthless"),
)
FOREIGN = ("de", "der", "des", "die", "el", "en", "et", "la", "las", "le", "les", "los", "mit", "que", "und", "une", "y", "zu")
FOREIGN_SHARE = 0.05  # of the words of a text in another language

LETTERS, UPPER, SYMBOLS = np.zeros(256, bool), np.zeros(256, bool), np.zeros(256, bool)
LETTERS[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
UPPER[0x41:0x5B] = True
SYMBOLS[[ord(c) for c in "#$%&*!|<>{}[]=\\^~+_"]] = True


def _lexicon(words: tuple[str, ...]) -> np.ndarray:
    chunk = next(text_chunks(pa.array([" ".join(words)])))
    return np.sort(hash_words(chunk, find_words(chunk)))


def _per_row(marked: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(marked)])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def _judge(value: np.ndarray, fine_below: float, bad_above: float, sure: np.ndarray) -> np.ndarray:
    """1 (bad) above one bound, 0 (fine) below the other, abstain between them or where not ``sure``."""
    vote = np.where(value > bad_above, 1, np.where(value < fine_below, 0, ABSTAIN))
    return np.where(sure, vote, ABSTAIN)


NO_WORDS = Lexicon(np.empty(0, np.uint64), np.empty(0))


@dataclass
class Reading:
    """What the rules and the scorer see of a chunk: hashed words with row boundaries, and style measures."""

    hashes: np.ndarray
    beginnings: np.ndarray
    first: np.ndarray
    solid: np.ndarray  # bytes other than white space, per row
    style: np.ndarray  # rows x (symbols, shouting, repeats, broken joins, other signs than letters, monotony)


def read_chunk(chunk: TextChunk) -> Reading:
    words = find_words(chunk, LETTERS)
    hashes = hash_words(chunk, words)
    n = np.diff(words.first)
    count = np.maximum(n, 1)
    rows = np.repeat(np.arange(len(n)), n)
    same = np.zeros(len(hashes), bool)
    same[1:] = (hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1])
    after = chunk.data[np.minimum(words.end, len(chunk.data) - 1)] if len(hashes) else np.empty(0, np.uint8)
    solid, letters = _per_row(NOT_SPACE[chunk.data], chunk.offsets), _per_row(LETTERS[chunk.data], chunk.offsets)
    held = np.unique(mix(hashes) >> np.uint64(24) | rows.astype(np.uint64) << np.uint64(40))
    distinct = np.bincount((held >> np.uint64(40)).astype(np.int64), minlength=len(n))
    style = np.column_stack([
        _per_row(SYMBOLS[chunk.data], chunk.offsets) / count,
        _per_row(UPPER[chunk.data], chunk.offsets) / np.maximum(letters, 1),
        _per_row(same, words.first) / count,
        np.where(n > 0, 1 - _per_row(after == 0x20, words.first) / count, 0),
        1 - letters / np.maximum(solid, 1),
        # Texts repeat more words the longer they are; in ordinary ones this measure stays nearly the same.
        1 - np.log(np.maximum(distinct, 1)) / np.log(np.maximum(n, 2))])
    short = np.minimum(words.end, words.start + BEGINNING_BYTES)
    return Reading(hashes, hash_spans(chunk, words.start, short), words.first, solid, style)


def _either(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Bad if one of two findings is, fine if one is and the other is not bad, else abstain."""
    return np.maximum(one, other)


def rule_votes(read: Reading, lexicon: Lexicon = NO_WORDS) -> np.ndarray:
    """Votes of all rules, rows x rules."""
    n = np.diff(read.first)
    solid, enough = read.solid > 0, n >= 8
    noisy, shouting, repeating, broken, unlettered, monotonous = read.style.T
    hostile = _per_row(lexicon.weigh(read.beginnings) >= SUSPECT, read.first)
    dense = np.where(hostile > 1, hostile, 0) / np.maximum(n, 1)
    # A list knows nothing of texts in other languages, so it abstains there unless it finds an insult.
    foreign = _per_row(np.isin(read.hashes, _FOREIGN), read.first) >= FOREIGN_SHARE * np.maximum(n, 1)
    silent = np.where((n > 0) & ~foreign, 0, ABSTAIN)
    return np.column_stack([
        _either(_judge(noisy, 0.05, 0.5, solid), _judge(repeating, 0.05, 0.3, enough)),
        _either(_judge(broken, 0.55, 0.75, enough), _judge(shouting, 0.2, 0.6, enough)),
        _either(_judge(unlettered, 0.09, 0.12, solid), _judge(monotonous, 0.22, 0.3, n >= 30)),
        *(np.where(_per_row(np.isin(read.hashes, known), read.first) > 0, 1, silent) for known in _LEXICONS),
        _judge(dense, 0.0075, 0.0125, enough & (len(lexicon.beginnings) > 0))])


def hashed_features(read: Reading, lexicon: Lexicon = NO_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """(row, feature) pairs, distinct: frequent word beginnings, style marks and votes."""
    n = np.diff(read.first)
    rows = np.repeat(np.arange(len(n), dtype=np.uint64), n)
    pairs, held = np.unique(mix(read.beginnings) >> np.uint64(24) | rows << np.uint64(40), return_counts=True)
    owner, start = pairs >> np.uint64(40), pairs & np.uint64((1 << 40) - 1)
    share = held / n[owner.astype(np.int64)]
    frequent = [(share >= least) & (held >= count) for least, count in FREQUENT]
    marks = np.column_stack([np.minimum(read.style * 10, 20), rule_votes(read, lexicon) + 1]).astype(np.uint64)
    marks += np.arange(1, marks.shape[1] + 1, dtype=np.uint64) * np.uint64(100)
    values = [*(mix(start[some] + np.uint64(level)) for level, some in enumerate(frequent)), mix(marks.ravel())]
    owners = [*(owner[some] for some in frequent), np.repeat(np.arange(len(n), dtype=np.uint64), marks.shape[1])]
    keys = np.unique(np.concatenate(owners) * np.uint64(FEATURES) + np.concatenate(values) % np.uint64(FEATURES))
    return (keys // np.uint64(FEATURES)).astype(np.int64), (keys % np.uint64(FEATURES)).astype(np.int32)


_LEXICONS, _FOREIGN = [_lexicon(words) for words in INSULTS], _lexicon(FOREIGN)
RULES = {"junk": slice(0, 3), "toxic": slice(3, 7)}


def _votes(lexicon: Lexicon):
    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch.column(1)):
                votes = rule_votes(read_chunk(chunk), lexicon)
                yield pa.record_batch({
                    **{name: batch.column(name)[chunk.first : chunk.first + len(chunk)] for name in ("doc_id", "key")},
                    **{t: pa.array([",".join(map(str, v)) for v in votes[:, RULES[t]].tolist()]) for t in TARGETS}})

    return vote


def _features(lexicon: Lexicon):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch.column(1)):
                rows, features = hashed_features(read_chunk(chunk), lexicon)
                bounds = np.searchsorted(rows, np.arange(len(chunk) + 1))
                kept = [batch.column(i)[chunk.first : chunk.first + len(chunk)] for i in (2, 3)]
                yield pa.record_batch([*kept, pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(features))],
                                      names=[*TARGETS, "features"])

    return find


def labeller_accuracies(patterns: dict[tuple[int, ...], int], annotated: bool = False,
                        rounds: int = 50) -> tuple[float, np.ndarray, dict]:
    """Share of positives, accuracy per labeller and class, and the posterior of each vote pattern, by EM.

    Labellers are taken as independent given the true label. The start is a majority vote; with ``annotated``, the
    last labeller is a person, whose votes decide the start where there are any.
    """
    votes, counts = np.array(list(patterns)), np.array(list(patterns.values()), float)
    cast = votes != ABSTAIN
    posterior = ((votes == 1).sum(1) + 0.1) / (cast.sum(1) + 0.2)
    if annotated:
        posterior = np.where(cast[:, -1], 0.05 + 0.9 * votes[:, -1], posterior)
    for _ in range(rounds):
        weights = np.stack([(1 - posterior) * counts, posterior * counts])
        prior = (weights[1].sum() + 1) / (counts.sum() + 2)
        # accuracy[c, r]: how often rule r votes c when the label is c, of the times it votes.
        accuracy = np.stack([(weights[c] @ (votes == c) + 4) / (weights[c] @ cast + 5) for c in (0, 1)])
        log = [np.where(votes == c, np.log(accuracy[c]), np.log(1 - accuracy[c])) * cast for c in (0, 1)]
        odds = log[1].sum(1) - log[0].sum(1) + np.log(prior / (1 - prior))
        posterior = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
    return prior, accuracy, dict(zip(patterns, posterior.tolist(), strict=True))


def fit_scorer(rows: np.ndarray, features: np.ndarray, labels: np.ndarray, rounds: int = 100,
               shrink: float = 1e-3) -> np.ndarray:
    """Weights of a logistic scorer from (row, feature) pairs; the last weight is the constant."""
    common = np.bincount(features, minlength=FEATURES) >= max(5, MIN_SHARE * len(labels))
    kept = common[features]
    rows, features = rows[kept], features[kept]
    weights, speed = np.zeros(FEATURES + 1), np.full(FEATURES + 1, 1e-8)
    for _ in range(rounds if len(labels) else 0):
        score = np.bincount(rows, weights[features], len(labels)) + weights[-1]
        error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - labels) / len(labels)
        slope = np.append(np.bincount(features, error[rows], FEATURES), error.sum())
        slope[:-1] += shrink * weights[:-1]
        speed += slope**2
        weights -= 0.5 * slope / np.sqrt(speed)
    return weights


@dataclass(frozen=True)
class Scorer:
    """What decides a document: the weights of each target and the lexicon that one of its marks comes from."""

    weights: dict[str, np.ndarray]
    lexicon: Lexicon


def _chances(scorer: Scorer, chunk: TextChunk) -> dict[str, np.ndarray]:
    """Probability of each target for every text of a chunk."""
    read = read_chunk(chunk)
    rows, features = hashed_features(read, scorer.lexicon)
    chance = {}
    for target, w in scorer.weights.items():
        total = np.bincount(rows, w[features], len(chunk)) + w[-1]
        chance[target] = np.where(read.solid > 0, 1 / (1 + np.exp(-np.clip(total, -30, 30))), 0.0)
    return chance


def _score(scorer: Scorer):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch.column(1)):
                yield pa.record_batch({"doc_id": batch.column(0)[chunk.first : chunk.first + len(chunk)],
                                       **{t: pa.array(c) for t, c in _chances(scorer, chunk).items()}})

    return score


def _keep_fit(scorer: Scorer, text_at: int):
    """Whole rows whose text is neither junk nor toxic."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch.column(text_at)):
                fit = np.all([c < REJECT_FROM for c in _chances(scorer, chunk).values()], axis=0)
                yield batch.slice(chunk.first, len(chunk)).filter(pa.array(fit))

    return keep


def train_scorer(texts: DataFrame, annotations: DataFrame | None, training_docs: int) -> Scorer:
    """The scorer of both targets, from the votes on all (doc_id, text) rows and the annotations."""
    lexicon = NO_WORDS if annotations is None else lexicon_of_labels(texts, annotations, training_docs)
    # Ids may be missing or repeated, so votes find their way back to a text by a hash of both.
    texts = texts.withColumn("key", F.xxhash64("doc_id", "text"))
    voted = texts.mapInArrow(_votes(lexicon), "doc_id bigint, key bigint, junk string, toxic string")
    if annotations is not None:
        given = annotations.groupBy("doc_id").agg(*(F.max(t).cast("string").alias(f"given_{t}") for t in TARGETS))
        voted = voted.join(given, "doc_id", "left").select(
            "key", *(F.concat_ws(",", t, F.coalesce(f"given_{t}", F.lit(str(ABSTAIN)))).alias(t) for t in TARGETS))
    voted = stored(voted, "votes")
    chosen = voted.orderBy("key").limit(training_docs).select("key", *TARGETS).toPandas().drop_duplicates("key")
    weights = {t: np.zeros(FEATURES + 1) for t in TARGETS}
    if len(chosen):
        # At most training_docs keys and votes, so this side may be broadcast. Equal rows train once.
        labelled = texts.sparkSession.createDataFrame(chosen, "key bigint, junk string, toxic string")
        sample = (texts.join(F.broadcast(labelled), "key").select("doc_id", "text", *TARGETS, "key").dropDuplicates(["key"])
                  .mapInArrow(_features(lexicon), "junk string, toxic string, features array<int>").toArrow())
        held = sample["features"].combine_chunks()
        features = held.flatten().to_numpy()
        rows = np.repeat(np.arange(len(held), dtype=np.int32), held.value_lengths().to_numpy())
        for target in TARGETS:
            patterns = {tuple(map(int, r[0].split(","))): r[1] for r in voted.groupBy(target).count().collect()}
            _, _, posterior = labeller_accuracies(patterns, annotations is not None)
            labels = np.array([posterior[tuple(map(int, v.split(",")))] for v in sample[target].to_pylist()])
            weights[target] = fit_scorer(rows, features, labels)
    return Scorer(weights, lexicon)


def quality_scores(docs: DataFrame, annotations: DataFrame | None = None, id_col: str = "doc_id",
                   text_col: str = "text", training_docs: int = TRAINING_DOCS) -> DataFrame:
    """(doc_id, junk, toxic, kept): both probabilities, and whether both stay below ``REJECT_FROM``.

    ``annotations`` (doc_id, junk, toxic; 0, 1 or NULL) may cover some of the documents.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    scorer = train_scorer(texts, annotations, training_docs)
    return (texts.mapInArrow(_score(scorer), "doc_id bigint, junk double, toxic double")
            .withColumn("kept", (F.col("junk") < REJECT_FROM) & (F.col("toxic") < REJECT_FROM)))


def read_annotations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "labels").select("doc_id", (1 - F.col("quality")).alias("junk"), "toxic")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Junk and toxicity probabilities of every document, and whether it is fit for training."""
    return quality_scores(read_table(spark, tables_dir, "documents"), read_annotations(spark, tables_dir))


def drop_poor_documents(docs: DataFrame, annotations: DataFrame | None = None) -> DataFrame:
    """The documents that are neither junk nor toxic."""
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    scorer = train_scorer(texts, annotations, TRAINING_DOCS)
    return docs.mapInArrow(_keep_fit(scorer, docs.columns.index("text")), docs.schema)
