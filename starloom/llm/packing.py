"""Packing documents into training sequences along a space-filling curve.

Each text gets a hashed word vector, projected to three dimensions.  A Hilbert
curve through these turns the vector into one sort key, so that documents next
to each other in key order have similar words.  The documents are laid end to
end in that order and cut every ``LENGTH`` tokens: neighbours share a sequence,
and only the last sequence is padded.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import chain
from unicodedata import normalize

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.merges import Merges, spread
from starloom.llm.tables import staged, text_or_empty

LENGTH = 4096
END_ID = 2
DIMENSIONS = 3
BITS = 16
#: Most words whose tokens one task remembers.
MEMORY = 200_000
#: Texts encoded at a time.
ROWS = 512


def hilbert_keys(points: np.ndarray) -> np.ndarray:
    """Place on the Hilbert curve of each row of whole numbers below ``2 ** BITS``."""
    x = points.astype(np.int64).T.copy()
    n = len(x)
    bit = 1 << (BITS - 1)
    while bit > 1:
        low = bit - 1
        for i in range(n):
            swap = np.where(x[i] & bit, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(x[i] & bit, low, swap)
            x[i] ^= swap
        bit >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    bit = 1 << (BITS - 1)
    while bit > 1:
        turn ^= np.where(x[n - 1] & bit, bit - 1, 0)
        bit >>= 1
    x ^= turn
    keys = np.zeros_like(x[0])
    for b in range(BITS - 1, -1, -1):
        for i in range(n):
            keys = (keys << 1) | ((x[i] >> b) & 1)
    return keys


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies: itself where printable, else one from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(x if x in plain else next(others)) for x in range(256)]


class Encoder:
    """Token ids and direction of texts.

    ASCII white space always ends a token, so texts are encoded word by word,
    the new words of many texts at once.  The first ``MEMORY`` words, which
    include the frequent ones, are remembered.  Words that the tokenizer may
    treat in a special way are left to its library; ids are always those of the
    tokenizer for the whole text.
    """

    def __init__(self, definition: str, end_id: int) -> None:
        self.definition, self.end_id = definition, end_id

    def __getstate__(self) -> dict:
        return {"definition": self.definition, "end_id": self.end_id}

    @cached_property
    def tokenizer(self):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        return Tokenizer.from_str(self.definition)

    @cached_property
    def rules(self) -> tuple[Merges, np.ndarray, np.ndarray, Callable, Callable] | None:
        """Merges, ids of a byte within and at the end of a part, how lines of words split, and what only the library treats.

        None for tokenizers other than lower-case byte-level ones with word ends.
        """
        import regex

        known = json.loads(self.definition)
        model, steps = known["model"], [x.get("type") for x in (known.get("normalizer") or {}).get("normalizers", [])]
        before = (known.get("pre_tokenizer") or {}).get("pretokenizers", [])
        if steps != ["NFC", "Replace", "Lowercase"] or [x["type"] for x in before] != ["Split", "ByteLevel"] or model.get("end_of_word_suffix") != "</w>":
            return None
        ids = model["vocab"]
        pairs = [x.split(" ") if isinstance(x, str) else x for x in model["merges"]]
        left, right, made = np.array([(ids[a], ids[b], ids[a + b]) for a, b in pairs]).T
        inner, last = (np.array([ids[x + end] for x in _byte_letters()]) for end in ("", "</w>"))
        # Odd spaces, control characters, special tokens and the Greek sigma, whose lower case varies, go to the library.
        marks = "|".join(regex.escape(x["content"]) for x in known["added_tokens"])
        odd = regex.compile(rf"Σ|[^\S\n]|(?!\n)\p{{C}}|{marks}" if marks else r"Σ|[^\S\n]|(?!\n)\p{C}")
        parts = regex.compile(before[0]["pattern"]["Regex"] + "|\n")
        return Merges(left, right, made, np.arange(len(made))), inner, last, parts.findall, odd.finditer

    def _encoded(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words end to end, and how many each has."""
        if not words:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        if self.rules is None:
            found = [x.ids for x in self.tokenizer.encode_batch_fast([x.decode() for x in words], add_special_tokens=False)]
            return np.fromiter((i for x in found for i in x), np.int64), np.array([*map(len, found)], np.int64)
        merges, inner, last, split, odd = self.rules
        # All words are looked at as one text with a line each.
        text, left = b"\n".join(words).decode(), []
        strange = [x.start() for x in odd(text)]
        if strange:
            lines = text.split("\n")
            left = np.unique(np.searchsorted(np.cumsum([len(x) + 1 for x in lines]), strange, side="right")).tolist()
            for i in left:
                lines[i] = ""
            text = "\n".join(lines)
        text = text.lower() if text.isascii() else normalize("NFC", text).lower()
        parts = split(text)
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        if not text.isascii():
            codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
            wide = 1 + (codes > 0x7F).astype(np.int64) + (codes > 0x7FF) + (codes > 0xFFFF)
            sizes = np.add.reduceat(wide, np.cumsum(sizes) - sizes)
        data = np.frombuffer(text.encode(), np.uint8)
        ends = np.cumsum(sizes) - 1
        symbols = inner[data]
        symbols[ends] = last[data[ends]]
        line = data[ends] == ord("\n")
        of = np.cumsum(line)[~line]
        ids, made = merges.apply(symbols[data != ord("\n")], sizes[~line])
        sizes = np.bincount(of, weights=made, minlength=len(words)).astype(np.int64)
        if left:
            found = [x.ids for x in self.tokenizer.encode_batch_fast([words[i].decode() for i in left], add_special_tokens=False)]
            starts = np.cumsum(sizes) - sizes
            ids = np.insert(ids, np.repeat(starts[left], [*map(len, found)]), [i for x in found for i in x])
            sizes[left] = [*map(len, found)]
        return ids, sizes

    def learn(self, words: set[bytes]) -> None:
        """Encode the words not met yet, and drop those beyond ``MEMORY`` that the last call added."""
        from xxhash import xxh3_64_intdigest

        if not hasattr(self, "places"):
            self.places: dict[bytes, int] = {}
            self.sizes = self.ids = np.zeros(0, np.int64)
            self.vectors = np.zeros((0, DIMENSIONS), np.float32)
            self.passing: list[bytes] = []
        for x in self.passing:
            del self.places[x]
        held = len(self.places)
        self.ids, self.sizes, self.vectors = self.ids[: self.sizes[:held].sum()], self.sizes[:held], self.vectors[:held]
        new = [*words.difference(self.places)]
        self.passing = new[max(0, MEMORY - held) :]
        ids, sizes = self._encoded(new)
        self.places.update(zip(new, range(held, held + len(new)), strict=True))
        self.ids, self.sizes = np.concatenate([self.ids, ids]), np.concatenate([self.sizes, sizes])
        self.starts = np.cumsum(self.sizes) - self.sizes
        hashed = np.array([xxh3_64_intdigest(x) for x in new], np.uint64)
        parts = [((hashed >> np.uint64(20 * i)) & np.uint64(0xFFFFF)).astype(np.float32) / 0x80000 - 1 for i in range(DIMENSIONS)]
        self.vectors = np.concatenate([self.vectors, np.stack(parts, axis=1)])

    def encode(self, texts: list[list[bytes]]) -> tuple[list[np.ndarray], np.ndarray]:
        """Ids of each text with the end id, and the sum of its word vectors; all words must have been learned."""
        counts = np.fromiter(map(len, texts), np.int64, len(texts))
        at = np.fromiter(map(self.places.__getitem__, chain.from_iterable(texts)), np.int64, int(counts.sum()))
        sizes = self.sizes[at]
        ids = self.ids[spread(self.starts[at], sizes)]
        before = np.append(0, np.cumsum(sizes))
        ends = np.cumsum(counts)
        vectors = np.zeros((len(texts), DIMENSIONS), np.float32)
        some = counts > 0
        if some.any():
            vectors[some] = np.add.reduceat(self.vectors[at], (ends - counts)[some], axis=0)
        return [np.append(x, self.end_id) for x in np.split(ids, before[ends[:-1]])], vectors


def _tokens(rows: DataFrame, encoder: Encoder, kind: str) -> DataFrame:
    shared = rows.sparkSession.sparkContext.broadcast(encoder)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                texts = [x.split() for x in part.column("bytes").to_pylist()]
                shared.value.learn(set().union(*texts))
                found, vectors = shared.value.encode(texts)
                vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
                keys = hilbert_keys(np.minimum((vectors + 1) * 2 ** (BITS - 1), 2**BITS - 1))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(keys), pa.array([*map(len, found)], pa.int64()), pa.array([x.astype(kind).tobytes() for x in found], pa.binary())],
                    ["doc_id", "key", "doc_tokens", "ids"],
                )

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"doc_id {id_type}, key long, doc_tokens long, ids binary")


def pack(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", length: int = LENGTH, end_id: int = END_ID) -> DataFrame:
    """One row per piece of a document: ``doc_id, start, length, doc_tokens, sequence_id, offset, ids``.

    ``ids`` holds the piece's token ids as little-endian unsigned 32-bit
    numbers, ``start`` counts the document's tokens before it and ``offset``
    the sequence's.  ``tokenizer`` is the path of a tokenizer file, read on the
    driver.  Each document ends with ``end_id``; NULL and empty texts are only
    that.  Repeated rows are packed each time.  An empty table gives an empty
    result; other columns are not read.
    """
    with open(tokenizer, encoding="utf-8") as file:
        encoder = Encoder(file.read(), end_id)
    kind = "<u2" if encoder.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
    rows = docs.select(F.col(key).alias("doc_id"), text_or_empty(text).cast("binary").alias("bytes"))
    tokens = staged(_tokens(rows, encoder, kind).withColumn("row", F.monotonically_increasing_id()), "packing")

    ordered = tokens.select("key", "row", "doc_tokens").repartitionByRange("key", "row").withColumn("part", F.spark_partition_id())
    ordered = staged(ordered, "packing")
    sums = ordered.groupBy("part").agg(F.sum("doc_tokens").alias("all"))  # one row per partition
    before = sums.select("part", (F.sum("all").over(Window.orderBy("part")) - F.col("all")).alias("before"))
    running = F.sum("doc_tokens").over(Window.partitionBy("part").orderBy("key", "row"))
    placed = ordered.join(F.broadcast(before), "part").select("row", (F.col("before") + running - F.col("doc_tokens")).alias("at"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, ids = batch.column("at").to_pylist(), batch.column("ids").to_pylist()
            of, out = [], []
            for i, (at, packed) in enumerate(zip(places, ids, strict=True)):
                values = np.frombuffer(packed, kind).astype("<u4")
                start = 0
                while start < len(values):
                    sequence, offset = divmod(at + start, length)
                    piece = values[start : start + length - offset]
                    of.append(i)
                    out.append((start, len(piece), len(values), sequence, offset, piece.tobytes()))
                    start += len(piece)
            columns = [pa.array([x[i] for x in out], pa.int64()) for i in range(5)]
            doc_ids = batch.column("doc_id").take(pa.array(of, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [doc_ids, *columns, pa.array([x[5] for x in out], pa.binary())],
                ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
            )

    id_type = rows.schema["doc_id"].dataType.simpleString()
    joined = tokens.select("row", "doc_id", "ids").join(placed, "row")
    return joined.mapInArrow(cut, f"doc_id {id_type}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")
