"""SentencePiece encoding and decoding of whole texts with NumPy.

A byte-pair model joins, again and again, the neighbouring symbols whose joint
piece has the best rank, the leftmost first.  Two characters can only end up in
one piece if they stand side by side in some piece of the vocabulary, so a text
falls apart into words at all other places.  The distinct words of a block are
encoded together, in rounds of merges (see ``merges``).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.hashing import Table, mix
from starloom.llm.merges import Merges, pair_key, spread
from starloom.llm.tables import text_or_empty

SPACE = "▁"
#: Characters encoded at a time; a longer word is encoded in one go.
BLOCK = 1 << 18
#: Texts taken out of a batch at a time.
ROWS = 256
_LAST_CODE = 0x110000


class SubwordModel:
    """A byte-pair SentencePiece model with byte fallback and no text normalisation.

    Symbols are numbered like the pieces; a character that is no piece has the
    number of its code point after them and is written as bytes.
    """

    def __init__(self, path: str) -> None:
        from sentencepiece.sentencepiece_model_pb2 import ModelProto

        model = ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        kinds = ModelProto.SentencePiece.Type
        rules = model.normalizer_spec
        if (
            model.trainer_spec.model_type != 2
            or not model.trainer_spec.byte_fallback
            or rules.precompiled_charsmap
            or rules.remove_extra_whitespaces
            or not rules.add_dummy_prefix
            or any(x.type in (kinds.USER_DEFINED, kinds.UNUSED) for x in model.pieces)
        ):
            raise ValueError(f"{path}: only plain byte-pair models with byte fallback are supported")
        self.pieces = [x.piece for x in model.pieces]
        self.scores = np.array([x.score for x in model.pieces])
        self.normal = np.array([x.type == kinds.NORMAL for x in model.pieces])
        self.bytes_at = np.array([i for i, x in enumerate(model.pieces) if x.type == kinds.BYTE])  # in byte order
        self.unknown = next(i for i, x in enumerate(model.pieces) if x.type == kinds.UNKNOWN)
        self.end_id = self.pieces.index("</s>")

    def __getstate__(self) -> dict:
        return {k: v for k, v in vars(self).items() if k in ("pieces", "scores", "normal", "bytes_at", "unknown", "end_id")}

    @cached_property
    def numbers(self) -> dict[str, int]:
        return {x: i for i, x in enumerate(self.pieces) if self.normal[i]}

    @cached_property
    def symbols(self) -> np.ndarray:
        """Symbol of each code point."""
        out = np.arange(_LAST_CODE, dtype=np.int32) + len(self.pieces)
        for piece, i in self.numbers.items():
            if len(piece) == 1:
                out[ord(piece)] = i
        out[ord(" ")] = out[ord(SPACE)]
        return out

    @cached_property
    def merges(self) -> Merges:
        """All ways to make a piece of two others; the piece's score ranks them."""
        number = lambda x: self.numbers.get(x, self.symbols[ord(x)] if len(x) == 1 else None)
        _, ranks = np.unique(-self.scores, return_inverse=True)
        found = [(number(x[:cut]), number(x[cut:]), i) for x, i in self.numbers.items() for cut in range(1, len(x))]
        left, right, made = np.array([x for x in found if x[0] is not None and x[1] is not None]).T
        return Merges(left, right, made, ranks[made])

    @cached_property
    def neighbours(self) -> Table:
        """Pairs of characters that stand side by side in some piece."""
        pairs = {(int(self.symbols[ord(a)]) << 32) | int(self.symbols[ord(b)]) for x in self.numbers for a, b in zip(x, x[1:], strict=False)}
        return Table(np.array(sorted(pairs), np.int64))

    def _ids(self, symbols: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Write symbols that are no pieces as bytes."""
        strange = symbols >= len(self.pieces)
        if not strange.any():
            return symbols, sizes
        code = np.where(strange, symbols - len(self.pieces), 0)
        length = 1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF)
        ends = np.cumsum(length)
        place = np.arange(ends[-1]) - np.repeat(ends - length, length)
        code, of = np.repeat(code, length), np.repeat(length, length)
        bits = code >> (6 * (of - 1 - place))
        value = np.where(place > 0, 0x80 | (bits & 0x3F), np.array([0, 0, 0xC0, 0xE0, 0xF0])[of] | bits)
        word = np.repeat(np.arange(len(sizes)), sizes)
        ids = np.where(np.repeat(strange, length), self.bytes_at[value & 0xFF], np.repeat(symbols, length))
        return ids, np.bincount(word, weights=length, minlength=len(sizes)).astype(np.int64)

    def _blocks(self, codes: np.ndarray, fresh: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Symbols and word starts of stretches of about ``BLOCK`` characters that end with a word."""
        begin, symbols, starts = 0, [], []
        for at in range(0, len(codes), BLOCK):
            part = self.symbols[codes[at : at + BLOCK + 1]]
            size = min(BLOCK, len(codes) - at)
            cut = np.ones(size, bool)  # whether a word ends after the character
            cut[: len(part) - 1] = (self.neighbours.find(pair_key(part[:-1], part[1:])) < 0) | fresh[at + 1 : at + len(part)]
            symbols.append(part[:size])
            starts.append(np.flatnonzero(cut) + at + 1)
            if len(starts[-1]):
                flat, ends = np.concatenate(symbols), np.concatenate(starts) - begin
                yield flat[: ends[-1]], np.append(0, ends[:-1])
                symbols, starts, begin = [flat[ends[-1] :]], [], begin + int(ends[-1])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each closed by the end id, and how many each has."""
        framed = [SPACE + x if x else "" for x in texts]
        codes = np.frombuffer("".join(framed).encode("utf-32-le"), np.uint32)
        sizes = np.array([*map(len, framed)])
        first = np.cumsum(sizes) - sizes
        fresh = np.zeros(len(codes) + 1, bool)
        fresh[first] = True
        found, counts, at = [], np.ones(len(texts), np.int64), 0
        for symbols, starts in self._blocks(codes, fresh):
            lengths = np.diff(np.append(starts, len(symbols)))
            place = np.arange(len(symbols)) - np.repeat(starts, lengths)
            weight = np.cumprod(np.full(int(lengths.max()), 0x9E3779B97F4A7C15, np.uint64))
            names = np.add.reduceat(mix(symbols.astype(np.uint64) + np.uint64(1)) * weight[place], starts)
            _, example, kind = np.unique(names, return_index=True, return_inverse=True)
            ids, pieces = self._ids(*self.merges.apply(symbols[spread(starts[example], lengths[example])], lengths[example]))
            found.append(ids[spread((np.cumsum(pieces) - pieces)[kind], pieces[kind])].astype(np.int32))
            text = np.searchsorted(first, starts + at, side="right") - 1
            counts += np.bincount(text, weights=pieces[kind], minlength=len(texts)).astype(np.int64)
            at += len(symbols)
        out = np.full(int(counts.sum()), self.end_id, np.int32)
        inner = np.ones(len(out), bool)
        inner[np.cumsum(counts) - 1] = False
        out[inner] = np.concatenate([np.zeros(0, np.int32), *found])
        return out, counts

    @cached_property
    def spelled(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Bytes of all pieces end to end, where each starts and how long it is."""
        texts = [x.replace(SPACE, " ").encode() if self.normal[i] else b"" for i, x in enumerate(self.pieces)]
        for value, i in enumerate(self.bytes_at):
            texts[i] = bytes([value])
        texts[self.unknown] = " ⁇ ".encode()
        sizes = np.array([*map(len, texts)])
        return np.frombuffer(b"".join(texts), np.uint8), np.cumsum(sizes) - sizes, sizes

    def _decode_plainly(self, ids: np.ndarray) -> str:
        """Text of ids whose byte pieces are no valid UTF-8: each stray byte becomes a replacement character."""
        flat, starts, sizes = self.spelled
        data, out = b"".join(flat[starts[i] : starts[i] + sizes[i]].tobytes() for i in ids), []
        while data:
            try:
                out.append(data.decode())
                break
            except UnicodeDecodeError as error:
                out.append(data[: error.start].decode() + "�")
                data = data[error.start + 1 :]
        return "".join(out)

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """Texts of the ids that lie end to end, ``counts`` of them each."""
        flat, starts, sizes = self.spelled
        data = flat[spread(starts[ids], sizes[ids])].tobytes()
        ends = np.append(0, np.cumsum(sizes[ids]))
        out, at = [], 0
        for count in counts.tolist():
            mine = ids[at : at + count]
            spoken = mine[sizes[mine] > 0][:1]
            try:
                text = data[ends[at] : ends[at + count]].decode()
            except UnicodeDecodeError:
                text = self._decode_plainly(mine)
            # The space put before every text goes again.
            out.append(text[1:] if len(spoken) and self.normal[spoken[0]] and self.pieces[spoken[0]].startswith(SPACE) else text)
            at += count
        return out


def encode(docs: DataFrame, model: SubwordModel, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with the token ids of each whole text in a new array column ``ids``.

    The ids are those of the SentencePiece library with an end id and no
    sampling.  NULL and empty texts have only the end id.  All rows and other
    columns stay; a column already named ``ids`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("array<int>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            flat, counts = [], []
            for at in range(0, len(batch), ROWS):
                part = shared.value.encode(batch.slice(at, ROWS).to_pylist())
                flat.append(part[0])
                counts.append(part[1])
            ends = np.append(0, np.cumsum(np.concatenate([np.zeros(0, np.int64), *counts]))).astype(np.int32)
            yield pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int32), *flat])))

    return docs.withColumn(ids, encoded(text_or_empty(text)))


def decode(docs: DataFrame, model: SubwordModel, ids: str = "ids", text: str = "text") -> DataFrame:
    """``docs`` with the text that the array column ``ids`` stands for in column ``text``; NULL ids give an empty text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            out = []
            for at in range(0, len(batch), ROWS):
                part = batch.slice(at, ROWS)
                counts = part.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                out += shared.value.decode(part.flatten().to_numpy(zero_copy_only=False), counts)
            yield pa.array(out, pa.string())

    return docs.withColumn(text, decoded(F.col(ids)))
