"""Byte-pair encoding of whole texts, long ones in halves that are joined exactly.

The words of a text become one row of signs in which the last sign of a word is
marked. Merges never reach across such a mark, so the whole text can be cut
anywhere, even inside a word. A long text is halved until its parts are short,
Spark encodes the parts in parallel, and neighbours are joined pair by pair up to
the whole text.

The ids near a cut can be wrong. A join therefore encodes a window around it anew
and lets the window grow until its first and last ids are those that the two sides
have there. From then on every id and the next one are neighbours in some correct
encoding, and only the encoding of the whole text has that property.
"""

from __future__ import annotations

import functools
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costgrid.llm.tokens import IDS, encoder
from costgrid.sources.interim import written

_ENCODED = "doc_id long, token_ids binary"
_ENCODED_ARROW = pa.schema([("doc_id", pa.int64()), ("token_ids", pa.binary())])
_PARTS = "row long, part int, signs string"
_PARTS_ARROW = pa.schema([("row", pa.int64()), ("part", pa.int32()), ("signs", pa.string())])
_SPECIAL = 0xE000  # a private code point stands for each special token; no sign of a text looks like it
_REMEMBERED = 100_000
_AT_ONCE = 4 << 20  # signs in one batch
_ROWS = 256  # texts in one batch


class PartEncoder:
    """Encodes any part of a text's signs and joins the ids of neighbouring parts.

    Signs are the tokenizer's letters for bytes, with a space after each word.
    The tokenizer must mark word ends with a suffix and know every byte.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        self.suffix = described["model"].get("end_of_word_suffix")
        if not self.suffix:
            raise ValueError(f"{path} does not mark the ends of words")
        described["model"]["end_of_word_suffix"] = None
        self.inner = Tokenizer.from_str(json.dumps(described)).model  # for a word whose end lies in another part
        special = {i: t.content for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.special = {content: chr(_SPECIAL + n) for n, content in enumerate(special.values())}
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")").split if special else lambda t: [t]
        self.reserved = {self.special[content]: [i] for i, content in special.items()}
        self.words = dict(self.reserved)

    def signs(self, text: str) -> str:
        """The whole text as signs."""
        words = []
        for piece in self.split_special(text):
            if piece in self.special:
                words.append(self.special[piece])
            else:
                piece = self.tokenizer.normalizer.normalize_str(piece)
                words += [word for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(piece)]
        return "".join([word + " " for word in words])

    def encode(self, signs: str) -> np.ndarray:
        """The ids of a part, which may begin and end inside a word."""
        *words, rest = signs.split(" ")
        ids = []
        for word in words:
            found = self.words.get(word)
            if found is None:
                found = [t.id for t in self.tokenizer.model.tokenize(word)]
                if len(word) <= 64:
                    if len(self.words) >= _REMEMBERED:
                        self.words = dict(self.reserved)
                    self.words[word] = found
            ids += found
        if rest:
            ids += [t.id for t in self.inner.tokenize(rest)]
        return np.array(ids, IDS)

    def signs_of(self, ids: np.ndarray) -> str:
        """The signs that ``ids`` stand for."""
        tokens = [self.tokenizer.id_to_token(i) for i in ids.tolist()]
        return "".join([self.special[t] + " " if t in self.special else t.removesuffix(self.suffix) + " " * t.endswith(self.suffix)
                        for t in tokens])

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The ids of two neighbouring parts as one."""
        if not (len(left) and len(right)):
            return np.concatenate([left, right])
        before, after = 1, 1
        while True:
            window = self.encode(self.signs_of(left[-before:]) + self.signs_of(right[:after]))
            begins = before >= len(left) or window[0] == left[-before]
            ends = after >= len(right) or window[-1] == right[after - 1]
            if begins and ends:
                return np.concatenate([left[:max(0, len(left) - before)], window, right[after:]])
            before, after = before if begins else 2 * before, after if ends else 2 * after

    def join_all(self, parts: list[np.ndarray]) -> np.ndarray:
        """The ids of a text from those of its parts, joined in pairs, then pairs of pairs."""
        while len(parts) > 1:
            parts = [self.join(*parts[i:i + 2]) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
        return parts[0] if parts else np.empty(0, IDS)


def halves(signs: str, longest: int) -> list[str]:
    """``signs`` cut in two until no part is longer than ``longest`` (2 or more); a space stays with the sign before it."""
    if len(signs) <= longest:
        return [signs]
    middle = len(signs) // 2
    middle += signs[middle] == " "
    return [*halves(signs[:middle], longest), *halves(signs[middle:], longest)]


@functools.lru_cache(maxsize=2)
def part_encoder(path: str) -> PartEncoder:
    """One encoder per Python process and tokenizer file."""
    return PartEncoder(path)


def encode_texts(documents: DataFrame, tokenizer_path: str, part_length: int = 1 << 15) -> DataFrame:
    """Token ids of every whole ``text``: ``doc_id`` and ``token_ids`` (little-endian unsigned 32-bit integers).

    They are those of the tokenizers library without added special tokens. A
    null text counts as empty; null ids and repeated rows each give a row. Texts
    of more than ``part_length`` characters are encoded in parts by several tasks.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    is_long = F.coalesce(F.length("text") > part_length, F.lit(False))

    def encode_short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_path).encode
        for batch in _slices(batches):
            ids = [encode(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], schema=_ENCODED_ARROW)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signs_of = part_encoder(tokenizer_path).signs
        for batch in batches:
            for row, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                parts = halves(signs_of(text.as_py()), part_length)
                step = max(1, _AT_ONCE // part_length)
                for at in range(0, len(parts), step):
                    some = parts[at:at + step]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([row] * len(some), pa.int64()), pa.array(range(at, at + len(some)), pa.int32()),
                         pa.array(some, pa.string())], schema=_PARTS_ARROW)

    def encode_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = part_encoder(tokenizer_path).encode
        for batch in batches:
            ids = [encode(signs.as_py()).tobytes() for signs in batch.column(2)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(ids, pa.binary())], names=["row", "part", "ids"])

    def join_parts(key: tuple, parts: pa.Table) -> pa.Table:
        ids = [np.frombuffer(p.as_py(), IDS) for p in parts.sort_by("part")["ids"]]
        return pa.table([[key[0].as_py()], [part_encoder(tokenizer_path).join_all(ids).tobytes()]],
                        schema=pa.schema([("row", pa.int64()), ("token_ids", pa.binary())]))

    # Written once, so that a row keeps its number when a task runs again.
    long = written(documents.where(is_long).withColumn("row", F.monotonically_increasing_id()), "long-texts")
    joined = (long.select("row", "text").mapInArrow(cut, _PARTS).repartition("row", "part")
              .mapInArrow(encode_parts, "row long, part int, ids binary")
              .groupBy("row").applyInArrow(join_parts, "row long, token_ids binary"))
    return documents.where(~is_long).mapInArrow(encode_short, _ENCODED).union(
        long.select("doc_id", "row").join(joined, "row").select("doc_id", "token_ids"))


def decode_texts(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """``encoded`` (``doc_id``, ``token_ids``) with the ``text`` that the tokenizers library decodes the ids to.

    Special tokens are included. For tokenizers without a decoder of their own,
    which give their tokens with a space between them.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _tokens(tokenizer_path)
        for batch in _slices(batches):
            texts = [" ".join([tokens[i] for i in np.frombuffer(ids.as_py(), IDS).tolist()]) for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=["doc_id", "token_ids", "text"])

    return encoded.select("doc_id", "token_ids").mapInArrow(decode, f"{_ENCODED}, text string")


@functools.lru_cache(maxsize=2)
def _tokens(path: str) -> list[str]:
    """Every token by its id."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    if tokenizer.decoder is not None:
        raise ValueError(f"{path} has a decoder of its own")
    return [tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())]


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, _ROWS):
            yield batch.slice(at, _ROWS)
