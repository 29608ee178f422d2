"""Byte-pair encoding and decoding with the vocabulary file of a public tokenizer.

The encoder never replays merges. An Aho-Corasick automaton finds the longest token that
starts at each character of a word; tokens are then laid end to end, and two may stand side
by side only if merging their letters would not have joined anything across the seam. Where
no token fits, the last one is taken back and shortened. A position that failed is never
tried again, so time grows with the length of the word and the result is exactly that of
merging by rank. Decoding reads every token's text from one table of offsets.

Supported are files for words without blanks: text is put in Unicode form NFC and lower
case, cut into letter runs, single digits and runs of other characters, and each piece's
bytes are merged with a marker at its end.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORD_BPE_FILE = "word_bpe_49k.json"
#: Encoded words remembered by a worker; beyond that it starts afresh.
REMEMBERED_WORDS = 400_000
#: Texts encoded and handed over at a time, in characters.
SLAB_CHARS = 1 << 20

#: Python also counts these as blanks; Unicode does not.
_SEPARATORS = "\x1c\x1d\x1e\x1f"
_BLANKS = regex.compile(r"\p{White_Space}+")
_END = "\x00"


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Bytes that print as themselves keep their character; the rest take those from U+0100 on.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class WordBpe:
    """Encoder and decoder for one vocabulary file (given as its JSON text)."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        model, suffix = spec["model"], spec["model"]["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        texts = {i: t for t, i in [*model["vocab"].items(), *self.special.items()]}
        self._piece = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self._cut = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self._letters = {i: c for i, c in enumerate(byte_letters())}

        ids = model["vocab"]
        self._halves: dict[int, tuple[int, int]] = {}
        self._joined: dict[tuple[int, int], int] = {}
        for rank, merge in enumerate(model["merges"]):
            a, b = merge.split(" ") if isinstance(merge, str) else merge
            pair = ids[a], ids[b]
            self._joined[pair] = rank
            self._halves[ids[a + b]] = pair

        self._automaton = ahocorasick.Automaton()
        keys = {t.removesuffix(suffix) + _END if t.endswith(suffix) else t: i for t, i in ids.items()}
        self._length = {i: len(k) for k, i in keys.items()}
        usable = {k: i for k, i in keys.items() if self._arises(i)}
        self._shorter = {
            i: next((usable[k[:n]] for n in range(len(k) - 1, 0, -1) if k[:n] in usable), -1)
            for k, i in usable.items()
        }
        for k, i in usable.items():
            self._automaton.add_word(k, i)
        self._automaton.make_automaton()
        self._fits: dict[tuple[int, int], bool] = {}
        self._known: dict[str, bytes] = {}

        # Decoding: every token's text with a blank behind it, end to end, and the offsets.
        table = [(texts.get(i, "") + " ").encode() for i in range(max(texts) + 1)]
        self._text = np.frombuffer(b"".join(table), dtype=np.uint8)
        self._offset = np.concatenate([[0], np.cumsum([len(t) for t in table])])

    def _seam(self, token: int, side: int) -> list[tuple[int, float]]:
        """What stands at one edge of a token while its letters are merged, smallest first,
        each with the rank of the merge that uses it up."""
        out = [(token, float("inf"))]
        while token in self._halves:
            rank = self._joined[self._halves[token]]
            token = self._halves[token][side]
            out.append((token, rank))
        return out[::-1]

    def _first_join(self, left: int, right: int) -> tuple[int, int] | None:
        """The first merge across the seam of two tokens, or None if there is none."""
        a, b = self._seam(left, 1), self._seam(right, 0)
        i = j = 0
        while True:
            (x, x_goes), (y, y_goes) = a[i], b[j]
            rank = self._joined.get((x, y))
            # Equal ranks are merged from the left: x's own merge lies left of the seam.
            if rank is not None and rank < x_goes and rank <= y_goes:
                return x, y
            if i + 1 == len(a) and j + 1 == len(b):
                return None
            if x_goes <= y_goes:
                i += 1
            else:
                j += 1

    def _arises(self, token: int) -> bool:
        """Whether merging a token's own letters ends in that token."""
        halves = self._halves.get(token)
        return halves is None or (
            self._first_join(*halves) == halves and all(map(self._arises, halves))
        )

    def _tokens(self, piece: str) -> list[int]:
        """Token ids of one piece (byte letters with the end marker)."""
        longest = [-1] * len(piece)
        for end, token in self._automaton.iter(piece):
            longest[end - self._length[token] + 1] = token
        dead = bytearray(len(piece) + 1)
        out: list[int] = []
        at, token = 0, longest[0]
        while at < len(piece):
            while token >= 0:
                if not dead[at + self._length[token]] and (not out or self._fit(out[-1], token)):
                    break
                token = self._shorter[token]
            if token >= 0:
                out.append(token)
                at += self._length[token]
                token = longest[at] if at < len(piece) else -1
            else:
                dead[at] = 1
                token = out.pop()
                at -= self._length[token]
                token = self._shorter[token]
        return out

    def _fit(self, left: int, right: int) -> bool:
        pair = left, right
        known = self._fits.get(pair)
        if known is None:
            if len(self._fits) >= REMEMBERED_WORDS:
                self._fits.clear()
            known = self._fits[pair] = self._first_join(left, right) is None
        return known

    def _word(self, word: str) -> bytes:
        """Packed ids of a word without blanks."""
        plain = unicodedata.normalize("NFC", word).replace("Σ", "σ").lower()
        ids: list[int] = []
        for piece in self._piece.findall(plain):
            ids += self._tokens("".join([self._letters[b] for b in piece.encode()]) + _END)
        packed = np.array(ids, dtype="<u4").tobytes()
        if len(word) <= 64:
            if len(self._known) >= REMEMBERED_WORDS:
                self._known.clear()
            self._known[word] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """Token ids of a text, packed as little-endian unsigned 32-bit integers.

        Special tokens spelled out in the text become those tokens.
        """
        out = []
        known = self._known.get
        for part in self._cut.split(text) if "<|" in text else [text]:
            if part in self.special:
                out.append(np.uint32(self.special[part]).astype("<u4").tobytes())
                continue
            odd = any(c in part for c in _SEPARATORS)
            for word in filter(None, _BLANKS.split(part)) if odd else part.split():
                packed = known(word)
                out.append(self._word(word) if packed is None else packed)
        return b"".join(out)

    def decode(self, packed: bytes) -> bytes:
        """The tokens' texts joined by blanks, in UTF-8."""
        ids = np.frombuffer(packed, dtype="<u4").astype(np.int64)
        if not len(ids):
            return b""
        start, size = self._offset[ids], self._offset[ids + 1] - self._offset[ids]
        ends = np.cumsum(size)
        at = np.repeat(start - ends + size, size) + np.arange(ends[-1])
        return self._text[at].tobytes()[:-1]


@lru_cache(maxsize=2)
def _coder(vocabulary: str) -> WordBpe:
    """One coder per worker and vocabulary, shared by its tasks."""
    return WordBpe(vocabulary)


def vocabulary_text(path: str | None = None) -> str:
    """Read a vocabulary file: ``path``, or the word vocabulary in ``$TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], WORD_BPE_FILE)
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_documents(docs: DataFrame, vocabulary: str | None = None, decoded: bool = False) -> DataFrame:
    """Add ``token_ids`` to documents: ids packed as little-endian unsigned 32-bit integers.

    ``docs`` needs ``text``; a null or empty text has no tokens. All columns and rows are
    kept; an existing ``token_ids`` (or ``decoded_text``) column is replaced. ``decoded``
    adds ``decoded_text``, decoded from the ids just made. ``vocabulary`` is the path of the
    tokenizer file on the machine that runs the driver; tasks get its content.
    """
    return _mapped(docs, vocabulary, "text", decoded)


def decode_documents(encoded: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Add ``decoded_text`` to documents that have packed ``token_ids`` (null: empty)."""
    return _mapped(encoded, vocabulary, "token_ids", True)


def _mapped(docs: DataFrame, vocabulary: str | None, source: str, decoded: bool) -> DataFrame:
    new = ["token_ids binary"] * (source == "text") + ["decoded_text string"] * decoded
    names = [n.split()[0] for n in new]
    docs = docs.drop(*names)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary_text(vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(shared.value)
        for batch in batches:
            for part in _slabs(batch, source):
                ids = part.column(source).to_pylist()
                if source == "text":
                    ids = [coder.encode(t or "") for t in ids]
                made = [pa.array(ids, pa.binary())] * (source == "text")
                if decoded:
                    made.append(pa.array([coder.decode(i or b"") for i in ids], pa.binary()).cast(pa.string()))
                yield pa.RecordBatch.from_arrays([*part.columns, *made], [*part.schema.names, *names])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema), *new])
    return docs.mapInArrow(run, schema)


def _slabs(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Runs of rows with about ``SLAB_CHARS`` bytes in ``column``, or one row."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    slab = np.cumsum(sizes.astype(np.int64)) // SLAB_CHARS
    cuts = [0, *(np.flatnonzero(np.diff(slab)) + 1), batch.num_rows]
    for a, b in zip(cuts[:-1], cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def encoded_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode all documents; count the tokens and digest ids and decoded text.

    One row per document: ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the packed ids) and
    ``decoded_sha256`` (of the decoded text).
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return encode_documents(docs, decoded=True).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded_text").cast("binary"), 256).alias("decoded_sha256"),
    )
