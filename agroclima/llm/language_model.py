"""Scores documents with a recurrent language model trained on the same corpus.

Words are counted over the whole corpus first. Each word belongs to a symbol: frequent words
have their own, others share one by ending, and words seen once stand, together with unseen
ones, for all that is rare. The network (``recurrent.py``) predicts symbols; which word of a
symbol it is follows from the counts. A document's score is the log10 probability of all its
words and its end.

Documents are dealt to chunks of limited size by hash. Only word hashes and counts leave a
chunk, so nothing that grows with the corpus is broadcast. Training averages networks that
were trained on different chunks, in turns that go through the whole training part once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agroclima.llm import recurrent
from agroclima.llm.scratch import written
from agroclima.llm.words import Words, slabs

#: Text that a chunk holds on average, in bytes.
CHUNK_BYTES = 6 << 20
#: Chunks that the network goes through side by side. The longest text of a run sets the
#: number of its steps, so wider runs take fewer steps in all.
CHUNKS_ABREAST = 6
#: Turns of training; networks are averaged after each.
TURNS = 4
#: Symbols: the rare words, the end of a text, frequent words, and endings.
RARE, END_SYMBOL, OTHER = 0, 1, 2
FREQUENT = 160
ENDINGS = recurrent.SYMBOLS - FREQUENT - 3

#: Stands for the end of a text among word hashes.
END = np.uint64(0xE0D0F0A07E870001)


def held_out() -> Column:
    """True for documents that are never learned from: a fixed fifth by id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1


_CHUNK = pa.schema(
    [("chunk", pa.int64())]
    + [(n, pa.binary()) for n in ("ids", "learned", "first", "words", "vocabulary", "endings", "counts")]
)


def _read_chunk(table: pa.Table) -> pa.Table:
    """Turn a chunk's texts into numbers: its vocabulary, and each text as places in it."""
    hashes, endings, sizes = [], [], []
    for batch in table.to_batches():
        for _, data, offsets in slabs(batch.column("text")):
            words = Words(data, offsets)
            last = words.data[words.end - 1].astype(np.uint16)
            one_before = np.where(words.end - words.start > 1, words.data[words.end - 2], 0)
            hashes.append(np.insert(words.hash, words.first[1:], END))
            endings.append(np.insert(last << 8 | one_before.astype(np.uint16), words.first[1:], 0))
            sizes.append(np.diff(words.first) + 1)
    size = np.concatenate(sizes)
    vocabulary, at, words = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
    learned = ~table.column("held_out").to_numpy().astype(bool)
    counts = np.bincount(words[np.repeat(learned, size)], minlength=len(vocabulary))
    values = (
        table.column("doc_id").fill_null(0).to_numpy().astype(np.int64),
        learned,
        np.concatenate([[0], np.cumsum(size)]).astype(np.int64),
        words.astype(np.int32),
        vocabulary,
        np.concatenate(endings)[at],
        counts.astype(np.int32),
    )
    return pa.Table.from_arrays(
        [table.column("chunk").slice(0, 1).cast(pa.int64()), *([v.tobytes()] for v in values)], schema=_CHUNK
    )


def _vocabularies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            hashes = np.frombuffer(row["vocabulary"], np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(len(hashes), row["chunk"])),
                    pa.array(np.arange(len(hashes), dtype=np.int32)),
                    pa.array(hashes),
                    pa.array(np.frombuffer(row["endings"], np.uint16).astype(np.int32)),
                    pa.array(np.frombuffer(row["counts"], np.int32)),
                ],
                ["chunk", "place", "word", "ending", "n"],
            )


def _symbols(counts: DataFrame) -> Column:
    """The symbol of each counted word, from its count, its hash and its ending."""
    end = int(END.astype(np.int64))
    top = [r["word"] for r in counts.where(F.col("word") != end).orderBy(F.desc("c"), "word").limit(FREQUENT).select("word").collect()]
    common = (
        counts.where(~F.col("word").isin([end, *top]) & (F.col("c") > 1))
        .groupBy("ending")
        .agg(F.sum("c").alias("c"))
        .orderBy(F.desc("c"), "ending")
        .limit(ENDINGS)
        .select("ending")
        .collect()
    )
    own = {end: END_SYMBOL} | {w: OTHER + 1 + i for i, w in enumerate(top)}
    shared = {r["ending"]: OTHER + 1 + FREQUENT + i for i, r in enumerate(common)}

    def looked_up(table: dict[int, int], key: str) -> Column:
        keys, values = F.array(*map(F.lit, table)), F.array(*map(F.lit, table.values()))
        return F.get(values, F.array_position(keys, F.col(key)).cast("int") - 1)

    by_ending = looked_up(shared, "ending") if shared else F.lit(None)
    return (
        F.when(F.col("word") == end, END_SYMBOL)
        .when(F.col("c") <= 1, RARE)
        .when(F.col("c") >= F.lit(_least(counts, top)), F.coalesce(looked_up(own, "word"), by_ending, F.lit(OTHER)))
        .otherwise(F.coalesce(by_ending, F.lit(OTHER)))
        .cast("int")
    )


def _least(counts: DataFrame, top: list[int]) -> int:
    """The smallest count among the most frequent words: rarer ones need no lookup."""
    return int(counts.where(F.col("word").isin(top)).agg(F.min("c")).first()[0] or 0) if top else 0


def score_documents(docs: DataFrame) -> DataFrame:
    """Learn from the documents outside ``held_out`` and score all, as whole texts.

    ``docs`` needs ``doc_id`` (integer) and ``text`` (null: empty); other columns are
    ignored. Returns one row per input row: ``doc_id``, ``held_out``, ``n_tokens`` (words in
    lower case and one end), ``n_known`` (those seen in training), ``train_tokens`` (all
    training tokens), ``base_score`` (log10 probability by smoothed word counts alone) and
    ``score`` (by the model). Unseen words count as one unknown word in both scores.
    """
    docs = docs.select(
        F.col("doc_id").cast("long"), F.coalesce(F.col("text"), F.lit("")).alias("text"), F.coalesce(held_out(), F.lit(False)).alias("held_out")
    )
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = written(
        docs.withColumn("chunk", F.pmod(F.xxhash64("doc_id", "text"), F.lit(math.ceil(size / CHUNK_BYTES) or 1)))
        .groupBy("chunk")
        .applyInArrow(_read_chunk, "chunk long, " + ", ".join(f"{n} binary" for n in _CHUNK.names[1:])),
        "word-chunks",
    )
    seen = chunks.select("chunk", "vocabulary", "endings", "counts").mapInArrow(
        _vocabularies, "chunk long, place int, word long, ending int, n int"
    )
    counts = written(
        seen.groupBy("word").agg(F.sum("n").alias("c"), F.min("ending").alias("ending")).where("c > 0"), "word-counts"
    )
    coded = written(counts.select("word", "c", _symbols(counts).alias("symbol")), "word-symbols")
    # One row per symbol, and how many words were seen once and twice.
    members = {r["symbol"]: r["c"] for r in coded.groupBy("symbol").agg(F.sum("c").alias("c")).collect()}
    kinds, once, twice = coded.agg(F.count(F.lit(1)), F.count_if(F.col("c") == 1), F.count_if(F.col("c") == 2)).first()
    lexicon = Lexicon(members, kinds, once, twice)
    places = seen.select("chunk", "place", "word").join(coded, "word", "left").select("chunk", "place", "c", "symbol")
    texts = written(
        chunks.select("chunk", "ids", "learned", "first", "words")
        .groupBy("chunk")
        .cogroup(places.groupBy("chunk"))
        .applyInArrow(lambda chunk, places: lexicon.encode(chunk, places), "chunk long, ids binary, learned binary, first binary, symbols binary, known binary, base binary, within binary"),
        "symbol-chunks",
    )
    network = train(texts)
    return texts.mapInArrow(
        lambda batches: _score(batches, network, lexicon.total),
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )


class Lexicon:
    """Word probabilities from counts; its size does not depend on the corpus."""

    def __init__(self, members: dict[int, int], kinds: int, once: int, twice: int):
        self.total = sum(members.values())
        self.kinds = kinds
        self.members = np.ones(recurrent.SYMBOLS)
        for symbol, count in members.items():
            self.members[symbol] = count
        # Of rare words to come, some are new and some were seen once: as many as words seen
        # once, and twice those seen twice, let expect (Good and Turing's estimate).
        self.unseen = (once + 1) / (once + 2 * twice + 2)
        self.once = (1 - self.unseen) / max(once, 1)

    def encode(self, chunk: pa.Table, places: pa.Table) -> pa.Table:
        """A chunk's texts as symbols, and what the counts alone say about each text."""
        order = np.argsort(places.column("place").to_numpy())
        c = places.column("c").fill_null(0).to_numpy()[order]
        symbol = places.column("symbol").fill_null(RARE).to_numpy()[order].astype(np.uint8)
        base = np.log10((c + 0.5) / (self.total + 0.5 * (self.kinds + 1)))
        within = np.where(
            symbol == RARE, np.where(c == 0, self.unseen, self.once), c / self.members[symbol]
        )
        row = chunk.to_pylist()[0]
        first, words = np.frombuffer(row["first"], np.int64), np.frombuffer(row["words"], np.int32)
        sums = [np.add.reduceat(v[words], first[:-1]).tobytes() for v in ((c > 0).astype(np.int64), base, np.log10(within))]
        return pa.table(
            {
                "chunk": [row["chunk"]],
                **{n: pa.array([row[n]], pa.binary()) for n in ("ids", "learned", "first")},
                "symbols": pa.array([symbol[words].tobytes()], pa.binary()),
                **{n: pa.array([v], pa.binary()) for n, v in zip(("known", "base", "within"), sums)},
            }
        )


def train(texts: DataFrame) -> np.ndarray:
    """Train the network on all learned texts, once through."""
    network, chunks = recurrent.initial(), texts.count()
    for turn in range(TURNS):
        start = network

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            trainer = recurrent.Trainer(start)
            for rows in _abreast(batches):
                size, symbols = _joined(rows)
                learned = np.frombuffer(b"".join(r["learned"] for r in rows), bool)
                trainer.learn(symbols[np.repeat(learned, size)], _bounds(size[learned]))
            if trainer.seen:
                yield _weighted(trainer.flat.astype(np.float64) * trainer.seen, trainer.seen)

        part = texts.where(F.pmod(F.xxhash64("chunk"), F.lit(TURNS)) == turn).select("first", "learned", "symbols")
        part = part.repartition(math.ceil(chunks / TURNS / CHUNKS_ABREAST) or 1)
        # Networks are summed in groups, as many as a group has: few vectors reach the driver.
        trained = part.mapInArrow(learn, "part long, sums binary, seen long")
        groups = math.ceil(math.sqrt(part.rdd.getNumPartitions()))
        rows = (
            trained.withColumn("part", F.pmod(F.spark_partition_id(), F.lit(groups)))
            .groupBy("part")
            .applyInArrow(_summed, "part long, sums binary, seen long")
            .collect()
        )
        if rows:
            total = sum(np.frombuffer(r["sums"], np.float64) for r in rows)
            network = (total / sum(r["seen"] for r in rows)).astype(np.float32)
    return network


def _abreast(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """The rows of a task, some at a time."""
    rows = (row for batch in batches for row in batch.to_pylist())
    while some := list(islice(rows, CHUNKS_ABREAST)):
        yield some


def _joined(rows: list[dict]) -> tuple[np.ndarray, np.ndarray]:
    """Sizes and symbols of the texts of several chunks."""
    size = np.concatenate([np.diff(np.frombuffer(r["first"], np.int64)) for r in rows])
    return size, np.frombuffer(b"".join(r["symbols"] for r in rows), np.uint8)


def _bounds(size: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(size)])


def _weighted(sums: np.ndarray, seen: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"part": [0], "sums": pa.array([sums.tobytes()], pa.binary()), "seen": [seen]})


def _summed(group: pa.Table) -> pa.Table:
    sums = sum(np.frombuffer(s.as_buffer(), np.float64) for s in group.column("sums"))
    return pa.Table.from_batches([_weighted(sums, sum(group.column("seen").to_pylist()))])


def _score(batches: Iterator[pa.RecordBatch], network: np.ndarray, total: int) -> Iterator[pa.RecordBatch]:
    for rows in _abreast(batches):
        size, symbols = _joined(rows)
        ids, learned, known, base, within = (
            np.frombuffer(b"".join(r[n] for r in rows), kind)
            for n, kind in (("ids", np.int64), ("learned", bool), ("known", np.int64), ("base", float), ("within", float))
        )
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(ids),
                pa.array(~learned),
                pa.array(size),
                pa.array(known),
                pa.array(np.full(len(ids), total)),
                pa.array(base),
                pa.array(recurrent.log10_probabilities(network, symbols, _bounds(size)) + within),
            ],
            ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
        )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of all documents."""
    return score_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
