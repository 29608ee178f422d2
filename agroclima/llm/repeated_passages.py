"""Passages that repeat across documents, found by prefix-free parsing.

Rolling hashes of 16 bytes choose triggers: in every run of ``length`` bytes, the place with
the lowest hash. The same bytes have the same trigger wherever they stand, and triggers cut
texts into phrases, each of which ends with a trigger and holds it nowhere before. A run is
therefore the end of one phrase and the start of the next, and the order of all runs follows
from two small sorted lists, whatever the number of copies: the phrases' ends, and behind
equal ends the phrases that follow. Equal runs are neighbours in that order.

The work is dealt out by trigger. A first round compares the triggers' hashes alone, so that
only places which may repeat take their text along. Equal pieces are folded before they are
sent and again where they meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agroclima.llm.batches import with_columns
from agroclima.llm.scratch import written
from agroclima.llm.words import mix, slabs

#: Bytes of a trigger (a power of 2).
TRIGGER = 16
#: Bytes hashed at a time, and of text whose triggers, or pieces, make one group.
CHUNK = 1 << 18
HASHED, PIECED = 32 << 20, 16 << 20
#: Texts are searched together up to so many bytes; their equal pieces are folded.
SLAB = 4 << 20

_U = np.uint64
_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * _U(0x9E3779B97F4A7C15))
_STEPS = {1: _U(0xD6E8FEB86659FD93), 2: _U(0xA0761D6478BD642F), 4: _U(0xE7037ED1A0B428DB), 8: _U(0x8EBC6AF09C88C6E3)}

ADDED = {"n_bytes": "long", "n_removed": "long", "n_spans": "long", "kept": "binary"}


def _hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``TRIGGER`` bytes from each place on."""
    out = _BYTE[data]
    for step, factor in _STEPS.items():
        out = out[:-step] * factor + out[step:]
    return mix(out)


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbours."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[: len(values) - (width - reach)], values[width - reach :])


def pieces(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Group the runs of ``length`` bytes inside texts by their trigger.

    Texts stand one after another in ``data``. Returns, for each group of successive runs, the
    text's number, where its first and its last run start, and its trigger's place and hash.
    """
    width = length - TRIGGER + 1
    found = [np.zeros((4, 0), dtype=np.int64)]
    for at in range(0, len(data) - length + 1, CHUNK):
        hashes = _hashes(data[at : at + CHUNK + length - 1])
        low = _lowest(hashes, width)
        inside = np.ones(len(low), dtype=bool)
        near = slice(np.searchsorted(offsets, at, "right"), np.searchsorted(offsets, at + len(low) + length))
        for end in offsets[near] - at:
            inside[max(end - length + 1, 0) : end] = False
        joined = inside[1:] & inside[:-1] & (low[1:] == low[:-1])
        first = np.flatnonzero(inside & ~np.concatenate([[False], joined]))
        last = np.flatnonzero(inside & ~np.concatenate([joined, [False]]))
        place = first + np.lib.stride_tricks.sliding_window_view(hashes, width)[first].argmin(axis=1)
        value = low[first].view(np.int64)
        again = last > place
        found.append(np.stack([first + at, last + at, place + at, value])[:, ~again])
        # In periodic text a trigger comes again before the last run, which then takes the next.
        for a, b, v in zip(first[again], last[again], value[again]):
            places = a + np.flatnonzero(hashes[a : b + width].view(np.int64) == v)
            starts = np.concatenate([[a], places[:-1] + 1])
            places, starts = places[starts <= b], starts[starts <= b]
            found.append(np.stack([starts + at, np.minimum(places, b) + at, places + at, np.full(len(places), v)]))
    first, last, place, value = np.concatenate(found, axis=1)
    return np.searchsorted(offsets, first, "right") - 1, first, last, place, value


def _lists(group: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, list[pa.Array]]:
    """The distinct values of ``group``, which is in order, and a list column for each other."""
    starts = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]])) if len(group) else np.zeros(0, np.int64)
    offsets = pa.array(np.append(starts, len(group)).astype(np.int32))
    return group[starts], [pa.ListArray.from_arrays(offsets, pa.array(c)) for c in columns]


def _flat(group: pa.Table, column: str) -> np.ndarray:
    return group.column(column).combine_chunks().flatten().to_numpy(zero_copy_only=False)


# -- first round: which triggers stand in several documents ----------------------------


def _triggers(batches: Iterator[pa.RecordBatch], length: int, groups: int) -> Iterator[pa.RecordBatch]:
    """Trigger hashes of documents, each once a slab of documents, dealt out by hash.

    Those that several documents of the slab have are known to repeat (``known``).
    """
    for batch in batches:
        keys = batch.column("_row").to_numpy()
        for row, data, offsets in slabs(batch.column("text"), SLAB):
            text, *_, value = pieces(data, offsets, length)
            order = np.lexsort((text, value))
            text, value = text[order], value[order]
            new = np.ones(len(text), dtype=bool)
            new[1:] = (text[1:] != text[:-1]) | (value[1:] != value[:-1])
            text, value = keys[row + text[new]], value[new]
            more = np.zeros(len(text), dtype=bool)
            more[1:] = value[1:] == value[:-1]
            known = more.copy()
            known[:-1] |= more[1:]
            for rows, is_known in ((~more, False), (known, True)):
                part = value[rows] % groups
                order = np.lexsort((text[rows], part))
                part, lists = _lists(part[order], text[rows][order], value[rows][order])
                flags = pa.array(np.full(len(part), is_known))
                yield pa.RecordBatch.from_arrays([pa.array(part), flags, *lists], ["part", "known", "rows", "values"])


def _repeated(group: pa.Table) -> pa.Table:
    """The triggers of each document that another document has too."""
    known = group.filter(group.column("known"))
    group = group.filter(pc.invert(group.column("known")))
    rows, values = _flat(group, "rows"), _flat(group, "values")
    order = np.argsort(values, kind="stable")
    same = np.zeros(len(order) + 1, dtype=bool)
    same[1:-1] = values[order][1:] == values[order][:-1]
    order = order[same[1:] | same[:-1]]
    rows = np.concatenate([rows[order], _flat(known, "rows")])
    values = np.concatenate([values[order], _flat(known, "values")])
    return pa.table({"_row": rows, "value": values})


# -- second round: compare the pieces around those triggers ----------------------------


def _cut_out(batches: Iterator[pa.RecordBatch], length: int, groups: int) -> Iterator[pa.RecordBatch]:
    """Pieces of text around repeated triggers, dealt out by trigger.

    Of equal pieces in a slab of documents, those of the smallest doc_id are sent; the others
    are known to repeat.
    """
    widest = 2 * length - TRIGGER
    for batch in batches:
        keys, ids = batch.column("_row").to_numpy(), batch.column("_order").to_numpy()
        wanted = batch.column("values")
        for row, data, offsets in slabs(batch.column("text"), SLAB):
            text, first, last, place, value = pieces(data, offsets, length)
            lists = wanted.slice(row, len(offsets) - 1)
            owner = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
            pair = mix(lists.flatten().to_numpy().view(np.uint64) + mix(owner.astype(np.uint64)))
            chosen = np.isin(mix(value.view(np.uint64) + mix(text.astype(np.uint64))), pair)
            text, first, last, place, value = (x[chosen] for x in (text, first, last, place, value))
            size, head = last + length - first, place - first
            padded = np.pad(data, (0, widest + -widest % 8))
            raw = np.lib.stride_tricks.sliding_window_view(padded, widest + -widest % 8)[first]
            inside = np.arange(raw.shape[1]) < size[:, None]
            raw *= inside
            content = mix(value.view(np.uint64) + ((head << 32) + size).astype(np.uint64))
            for column in raw.view(np.uint64).T:
                content = mix(content * _STEPS[1] + column)
            key, doc, start = keys[row + text], ids[row + text], (first - offsets[text]).astype(np.int32)
            head, size = head.astype(np.int16), size.astype(np.int16)
            order = np.lexsort((doc, content))
            new = np.ones(len(order), dtype=bool)
            new[1:] = content[order][1:] != content[order][:-1]
            top = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
            known = np.zeros(len(order), dtype=bool)
            known[order] = (doc[order] > doc[top]) & (raw[order] == raw[top]).all(axis=1)
            for rows, is_known in ((~known, False), (known, True)):
                order = np.flatnonzero(rows)[np.argsort(value[rows] % groups, kind="stable")]
                part, lists = _lists(value[order] % groups, key[order], doc[order], start[order], head[order], size[order])
                sent = inside[order] if not is_known else np.zeros((len(order), 0), dtype=bool)
                cuts = np.searchsorted(value[order] % groups, np.append(part, groups))
                texts = [raw[order[a:b]][:, : sent.shape[1]][sent[a:b]].tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part), pa.array(np.full(len(part), is_known)), *lists, pa.array(texts, pa.binary())],
                    ["part", "known", "rows", "docs", "starts", "heads", "sizes", "bytes"],
                )


def _classes(phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort phrases (rows of bytes): each one's rank, and what neighbours have in common.

    Entry r of the second array counts the leading bytes that ranks r - 1 and r share.
    """
    words = np.pad(phrases, ((0, 0), (0, -phrases.shape[1] % 8))).view(">u8")
    order = np.lexsort(words.T[::-1])
    shared = np.zeros(len(order), dtype=np.int64)
    differ = phrases[order[1:]] != phrases[order[:-1]]
    shared[1:] = np.where(differ.any(axis=1), differ.argmax(axis=1), phrases.shape[1])
    rank = np.empty(len(order), dtype=np.int64)
    rank[order] = np.arange(len(order))
    return rank, shared


def seen_before(raw: np.ndarray, head: np.ndarray, size: np.ndarray, doc: np.ndarray, length: int) -> np.ndarray:
    """Which runs of ``length`` bytes in pieces of text also stand in a smaller document.

    ``raw`` holds a piece a row, its trigger after ``head`` bytes. Column k of the result
    speaks for the run that starts k bytes before the trigger.
    """
    n = length - TRIGGER + 1
    padded = np.pad(raw, ((0, 0), (n, length)))
    trigger = np.arange(len(raw))[:, None], (head + n)[:, None]
    # A phrase's ends are compared from its trigger backwards, the next phrase forwards.
    ends, ends_shared = _classes(padded[trigger[0], trigger[1] + np.arange(TRIGGER - 1, -n, -1)])
    following, following_shared = _classes(padded[trigger[0], trigger[1] + np.arange(length)])
    seen = np.zeros((len(raw), n), dtype=bool)
    for k in range(n):
        # Runs that start here lie in the piece.
        runs = np.flatnonzero((head >= k) & (size - head >= length - k))
        if not len(runs):
            continue
        end = np.cumsum(ends_shared < TRIGGER + k)[ends[runs]]
        follow = np.cumsum(following_shared < length - k)[following[runs]]
        place = end * (len(raw) + 1) + follow
        order = np.argsort(place, kind="stable")
        new = np.concatenate([[True], place[order][1:] != place[order][:-1]])
        least = np.minimum.reduceat(doc[runs][order], np.flatnonzero(new))[np.cumsum(new) - 1]
        seen[runs[order], k] = least < doc[runs][order]
    return seen


def _covered(group: pa.Table, length: int) -> pa.Table:
    """Byte spans of documents that stand in a smaller one, as start * 2**32 + end."""
    known = group.filter(group.column("known"))
    group = group.filter(pc.invert(group.column("known")))
    rows, doc, start, head, size = (_flat(group, c).astype(np.int64) for c in ("rows", "docs", "starts", "heads", "sizes"))
    inside = np.arange(2 * length - TRIGGER) < size[:, None]
    raw = np.zeros(inside.shape, dtype=np.uint8)
    raw[inside] = np.frombuffer(b"".join(group.column("bytes").to_pylist()), dtype=np.uint8)
    seen = np.pad(seen_before(raw, head, size, doc, length), ((0, 0), (1, 1)))
    # Successive runs make one span; runs further before the trigger start earlier.
    piece, late = np.nonzero(seen[:, 1:-1] & ~seen[:, :-2])
    _, early = np.nonzero(seen[:, 1:-1] & ~seen[:, 2:])
    trigger = (start + head)[piece]
    whole, size = _flat(known, "starts").astype(np.int64), _flat(known, "sizes").astype(np.int64)
    rows = np.concatenate([rows[piece], _flat(known, "rows")])
    begin = np.concatenate([trigger - early, whole])
    end = np.concatenate([trigger - late + length, whole + size])
    return pa.table({"_row": rows, "span": begin << 32 | end})


def _without(text: bytes, spans: np.ndarray) -> tuple[int, int, int, bytes]:
    """Bytes of a text, bytes and runs of bytes removed, and what is left."""
    begin, end = np.sort(spans) >> 32, np.maximum.accumulate(np.sort(spans) & 0xFFFFFFFF)
    new = np.concatenate([[True], begin[1:] > end[:-1]])
    begin, end = begin[new], end[np.concatenate([new[1:], [True]])]
    kept = b"".join(text[a:b] for a, b in zip([0, *end], [*begin, len(text)]))
    return len(text), len(text) - len(kept), len(begin), kept


def remove_repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """Remove every byte inside a run of ``length`` bytes that a smaller doc_id has as well.

    ``docs`` needs ``doc_id`` (integer) and ``text``, which counts as UTF-8 bytes; a null
    text is empty. Runs lie within one document, may overlap, and are judged on the texts as
    given. All rows and columns are kept; columns named like those added are replaced. Adds
    ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed stretches) and ``kept``, the
    other bytes joined, which may cut a character in two.

    Rows with one doc_id remove nothing from each other. Rows without a doc_id come last.
    ``length`` is twice a trigger's bytes at least.
    """
    if length < 2 * TRIGGER:
        raise ValueError(f"length must be {2 * TRIGGER} at least")
    docs = docs.withColumn("_row", F.xxhash64("doc_id", F.lit(0), "text"))
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    hashed, pieced = total // HASHED + 1, total // PIECED + 1
    triggers = docs.select("_row", "text").mapInArrow(
        lambda batches: _triggers(batches, length, hashed),
        "part long, known boolean, rows array<long>, values array<long>",
    )
    repeated = written(
        triggers.groupBy("part").applyInArrow(_repeated, "_row long, value long"), "repeated-triggers"
    )
    repeated = repeated.groupBy("_row").agg(F.collect_list("value").alias("values"))
    # Both joins with the texts take the same columns, so that texts are shuffled once.
    order = F.coalesce("doc_id", F.lit(2**63 - 1)).cast("long").alias("_order")
    sent = docs.join(repeated, "_row").select("_row", order, "text", "values").mapInArrow(
        lambda batches: _cut_out(batches, length, pieced),
        "part long, known boolean, rows array<long>, docs array<long>, starts array<int>, heads array<short>, "
        "sizes array<short>, bytes binary",
    )
    spans = (
        sent.groupBy("part")
        .applyInArrow(lambda group: _covered(group, length), "_row long, span long")
        .groupBy("_row")
        .agg(F.collect_list("span").alias("_spans"))
    )

    def make(rows: pa.RecordBatch) -> list[pa.Array]:
        made = []
        for text, found in zip(rows.column("text").cast(pa.binary()), rows.column("_spans")):
            text = text.as_py() or b""
            made.append(_without(text, found.values.to_numpy()) if found.is_valid else (len(text), 0, 0, text))
        kinds = [pa.int64() if kind == "long" else pa.binary() for kind in ADDED.values()]
        return [pa.array([row[i] for row in made], kind) for i, kind in enumerate(kinds)]

    return with_columns(docs.join(spans, "_row", "left"), "text", ADDED, make).drop("_row", "_spans")


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of all documents without passages that smaller documents have."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_passages(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
