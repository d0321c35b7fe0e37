"""Scoring texts with a hidden Markov language model trained on the corpus.

Latent states emit word classes (hashes of words), and a class emits its words by their
counts, so the model stays a few megabytes large however many words there are:

    P(text) = forward(classes of the words) * product of P(word | class of the word)

Texts become blocks of a few thousand documents with their own small vocabulary. Word counts
are added up over all blocks and handed back to each block through one shuffle of
(block, word) pairs, in which a frequent word is one row per block. Baum-Welch runs on the
blocks of the training documents: each task sums expected counts, Spark adds those up, and the
driver holds only the totals per class. The scaled forward recursion then gives the exact
probability of every whole text.

Defined results: a NULL or blank text is its end token alone; repeated rows are scored alike;
without training documents every word is unseen; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.tables import read_table, stored
from strata.llm.text_arrays import find_words, hash_words, text_chunks

STATES, CLASSES = 6, 1 << 16
ROUNDS = 3
SEGMENT = 128  # Baum-Welch runs on stretches of this many tokens; scoring on whole texts
SMOOTHING = 0.1
BLOCK_BYTES = 8 << 20
TRAINING_TOKENS = 1 << 18  # handled at once by Baum-Welch
END = np.uint64(0x0E0D0F7E87)  # stands for the end of a text among the word hashes

BLOCK_SCHEMA = ("block bigint, doc_ids array<bigint>, held_out array<boolean>, first binary, tokens binary, "
                "classes binary, vocabulary array<bigint>, counts array<int>")


def _squeeze(tokens: np.ndarray) -> bytes:
    return len(tokens).to_bytes(8, "little") + pa.compress(tokens.tobytes(), codec="zstd", asbytes=True)


def _unsqueeze(data: bytes) -> np.ndarray:
    return np.frombuffer(pa.decompress(data[8:], 4 * int.from_bytes(data[:8], "little"), codec="zstd"), "<u4")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of texts; their ids count on within a task, so that equal rows elsewhere have blocks of their own."""
    block_ids = count(TaskContext.get().partitionId() << 32)
    for batch in batches:
        for chunk in text_chunks(batch.column(2), BLOCK_BYTES):
            words = find_words(chunk)
            hashes = np.insert(hash_words(chunk, words), words.first[1:], END)
            first = words.first + np.arange(len(chunk) + 1)
            vocabulary, tokens = np.unique(hashes, return_inverse=True)
            rows = slice(chunk.first, chunk.first + len(chunk))
            held = batch.column(1)[rows]
            training = np.repeat(~np.asarray(held.to_pylist(), bool), np.diff(first))
            counts = np.bincount(tokens[training], minlength=len(vocabulary))
            ids = batch.column(0)[rows]
            yield pa.record_batch({
                "block": pa.array([next(block_ids)], pa.int64()), "doc_ids": [ids.to_pylist()],
                "held_out": [held.to_pylist()], "first": [first.astype("<i8").tobytes()],
                "tokens": [_squeeze(tokens.astype("<u4"))], "classes": [(vocabulary % np.uint64(CLASSES)).astype("<u2").tobytes()],
                "vocabulary": pa.array([vocabulary.view(np.int64)], pa.list_(pa.int64())),
                "counts": pa.array([counts], pa.list_(pa.int32()))})


class StateModel:
    """Start, transition and class emission probabilities of the latent states."""

    def __init__(self, start: np.ndarray, move: np.ndarray, emit: np.ndarray):
        self.start, self.move, self.emit = start, move, emit  # K, K x K, classes x K

    @classmethod
    def untrained(cls, seed: int = 11) -> StateModel:
        noise = np.random.default_rng(seed).lognormal(0, 1, (CLASSES, STATES))
        move = np.full((STATES, STATES), 0.1 / (STATES - 1)) + np.eye(STATES) * (0.9 - 0.1 / (STATES - 1))
        return cls(np.full(STATES, 1 / STATES), move, noise / noise.sum(0))

    @classmethod
    def from_counts(cls, start: np.ndarray, move: np.ndarray, emit: np.ndarray) -> StateModel:
        """Totals become probabilities; a state leans on the overall share of each class where it saw little."""
        overall = emit.sum(1, keepdims=True) + 1e-4
        start, move, emit = start + 1, move + 1, emit + 10 * overall / overall.sum()
        return cls(start / start.sum(), move / move.sum(1, keepdims=True), emit / emit.sum(0))

    def log_likelihood(self, classes: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Natural log of the probability of each class sequence, by the scaled forward recursion."""
        lengths = np.diff(first)
        order = np.argsort(-lengths, kind="stable")
        begins, lengths = first[:-1][order], lengths[order]
        total, state = np.zeros(len(order)), np.tile(self.start, (len(order), 1))
        active = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)), "left")
        for t, n in enumerate(active.tolist()):
            state = (state[:n] @ self.move if t else state[:n]) * self.emit[classes[begins[:n] + t]]
            scale = state.sum(1)
            state /= scale[:, None]
            total[:n] += np.log(scale)
        out = np.empty(len(order))
        out[order] = total
        return out

    def expected_counts(self, classes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expected starts, moves and emissions (forward-backward) over the given class sequences."""
        lengths = np.diff(first)
        order = np.argsort(-lengths, kind="stable")
        begins, lengths = first[:-1][order], lengths[order]
        active = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)), "left").tolist()
        ahead, scales, state = [], [], np.tile(self.start, (len(order), 1))
        for t, n in enumerate(active):
            state = (state[:n] @ self.move if t else state[:n]) * self.emit[classes[begins[:n] + t]]
            scales.append(state.sum(1, keepdims=True))
            state = state / scales[-1]
            ahead.append(state)
        moves, emits = np.zeros((STATES, STATES)), np.zeros((CLASSES, STATES))
        shares = np.empty((len(classes), STATES), self.emit.dtype)
        back = np.ones((0, STATES), self.emit.dtype)
        for t in range(len(active) - 1, -1, -1):
            n = active[t]
            back = np.concatenate([back, np.ones((n - len(back), STATES), back.dtype)])
            shares[begins[:n] + t] = ahead[t] * back
            if t:
                back = self.emit[classes[begins[:n] + t]] * back / scales[t]
                moves += ahead[t - 1][:n].T @ back
                back = back @ self.move.T
        for k in range(STATES):
            emits[:, k] = np.bincount(classes, shares[:, k], CLASSES)
        return shares[begins[lengths > 0]].sum(0), moves * self.move, emits


def _read_block(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens, text boundaries and the class of each vocabulary entry."""
    return _unsqueeze(row["tokens"]), np.frombuffer(row["first"], "<i8"), np.frombuffer(row["classes"], "<u2")


def _expect(model: StateModel):
    """Per task: expected counts of its training texts, one row per class; starts and moves have negative keys."""

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros(STATES), np.zeros((STATES, STATES)), np.zeros((CLASSES, STATES))]
        for batch in batches:
            for row in batch.to_pylist():
                tokens, first, classes = _read_block(row)
                training = np.flatnonzero(~np.asarray(row["held_out"], bool))
                if not len(training):
                    continue
                lengths = np.diff(first)[training]
                kept = np.repeat(first[training] - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())
                ends = np.cumsum(lengths)
                cuts = np.union1d(np.arange(0, ends[-1], SEGMENT), np.append(0, ends))
                sequence = classes[tokens[kept]]
                while len(cuts) > 1:
                    part = cuts[: max(2, np.searchsorted(cuts, cuts[0] + TRAINING_TOKENS))]
                    counts = model.expected_counts(sequence[part[0] : part[-1]], part - part[0])
                    for total, counted in zip(totals, counts, strict=True):
                        total += counted
                    cuts = cuts[len(part) - 1 :]
        starts, moves, emits = totals
        seen = np.flatnonzero(emits.any(1))
        values = np.concatenate([starts[None], moves, emits[seen]])
        keys = np.concatenate([np.arange(-STATES - 1, 0), seen])
        yield pa.record_batch([pa.array(keys), *(pa.array(np.ascontiguousarray(values[:, k])) for k in range(STATES))],
                              names=["key", *(f"s{k}" for k in range(STATES))])

    return expect


def train(blocks: DataFrame, rounds: int = ROUNDS) -> StateModel:
    """Baum-Welch over the training documents of all blocks."""
    model, names = StateModel.untrained(), [f"s{k}" for k in range(STATES)]
    wanted = blocks.select("held_out", "first", "tokens", "classes")
    for _ in range(rounds):
        single = StateModel(*(x.astype(np.float32) for x in (model.start, model.move, model.emit)))
        expected = wanted.mapInArrow(_expect(single), "key bigint, " + ", ".join(f"{s} double" for s in names))
        # At most one row per class and state, whatever the size of the corpus.
        totals = expected.groupBy("key").agg(*(F.sum(s).alias(s) for s in names)).toPandas().set_index("key")
        full = totals.reindex(range(-STATES - 1, CLASSES), fill_value=0.0).to_numpy()
        model = StateModel.from_counts(full[0], full[1 : STATES + 1], full[STATES + 1 :])
    return model


def _score(model: StateModel, class_mass: np.ndarray, train_tokens: int, train_words: int):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                tokens, first, classes = _read_block(row)
                known = np.asarray(row["known"], np.int64)
                counted = np.log10(known + SMOOTHING)
                n = np.diff(first)
                base = np.add.reduceat(counted[tokens], first[:-1])
                inside = np.add.reduceat((counted - np.log10(class_mass[classes]))[tokens], first[:-1])
                yield pa.record_batch({
                    "doc_id": pa.array(row["doc_ids"], pa.int64()), "held_out": pa.array(row["held_out"]),
                    "n_tokens": pa.array(n), "n_known": pa.array(np.add.reduceat((known > 0)[tokens].astype(np.int64), first[:-1])),
                    "train_tokens": pa.array([train_tokens] * len(n), pa.int64()),
                    "base_score": pa.array(base - n * np.log10(train_tokens + SMOOTHING * (train_words + 1))),
                    "score": pa.array(model.log_likelihood(classes[tokens], first) / np.log(10) + inside)})

    return score


def score_texts(docs: DataFrame, held_out, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every text under the state model and under plain smoothed word counts.

    ``held_out`` is a boolean column: those rows are scored but not learned from.
    """
    blocks = stored(docs.select(F.col(id_col).cast("bigint"), F.coalesce(held_out, F.lit(False)), F.col(text_col))
                    .mapInArrow(_blocks, BLOCK_SCHEMA), "text-blocks")
    pairs = blocks.select("block", F.posexplode(F.arrays_zip("vocabulary", "counts"))).select(
        "block", "pos", F.col("col.vocabulary").alias("word"), F.col("col.counts").alias("n"))
    same = Window.partitionBy("word")
    counted = stored(pairs.select("block", "pos", F.pmod("word", F.lit(CLASSES)).alias("class"),
                                  F.sum("n").over(same).alias("known"),
                                  (F.min("block").over(same) == F.col("block")).alias("once")), "word-counts")
    # One row per class; (known + smoothing) of its words, and the smoothing of one unseen word.
    per_class = (counted.filter("once AND known > 0").groupBy("class")
                 .agg(F.sum("known").alias("tokens"), F.count("*").alias("words")).toPandas().set_index("class")
                 .reindex(range(CLASSES), fill_value=0))
    mass = (per_class["tokens"] + SMOOTHING * (per_class["words"] + 1)).to_numpy(float)
    known = counted.groupBy("block").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("pos", "known"))), lambda x: x["known"]).alias("known"))
    model = train(blocks)
    return blocks.drop("vocabulary", "counts").join(known, "block").mapInArrow(
        _score(model, mass, int(per_class["tokens"].sum()), int(per_class["words"].sum())),
        "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents; a tenth of them, by the checksum of their id, is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    return score_texts(read_table(spark, tables_dir, "documents"), held_out)
