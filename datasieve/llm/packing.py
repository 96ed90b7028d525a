"""Packing of examples into training sequences under several limits at once.

A sequence may hold so many tokens, so many segments and so many tokens that
bear loss. What an example needs of each limit, and what a sequence has left of
each, are vectors; the example whose need points most in the direction of what is left
(the greatest dot product) goes in next. That spreads long and short examples,
and those of much and little loss, over the sequences, so no limit runs out early.

Each task packs the examples it reads, a bounded pool at a time: nothing is
shuffled, and a task that runs again packs the same sequences.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Split

from ..sources.tables import read_table

#: New examples, or waiting tokens, at which a task packs.
POOL_EXAMPLES, POOL_TOKENS = 512, 1 << 20
#: Sequences' worth of tokens that packing leaves, so that the next sequences have examples to choose from.
SPARE = 16
#: Longer words are encoded afresh each time, shorter ones remembered: bounds a worker's memory.
SHORT_WORD, REMEMBERED = 48, 1_000_000

PIECES = ("start long, length long, loss_tokens long, ids binary, example_tokens long, "
          "sequence_id long, offset long")


@dataclass(frozen=True)
class Limits:
    """What one sequence holds at most."""

    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048


#: Characters that the tokenizer lower-cases as Python does, and what it splits off from runs of such letters.
PLAIN = re.compile(r"[\n\x20-\x7EÀ-ÖØ-öø-ÿ]*")
SPLIT_OFF = r"('s|'t|'re|'ve|'m|'ll|'d|[0-9]|[^\sa-z0-9ß-öø-ÿ]+)"


class WordEncoder:
    """Ids of texts by a tokenizer with word ends; each word is encoded once and remembered.

    The tokenizer's words never hold white space. Those of plain characters go
    to its model directly, many at a time; what else stands between two spaces
    passes through the whole tokenizer.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.model = Tokenizer(self.tokenizer.model)
        self.model.pre_tokenizer = Split(" ", "removed")
        as_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {c: as_bytes.pre_tokenize_str(c)[0][0] for c in map(chr, range(0xDF, 0x100))}
        self.ends = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {"": b""}

    def _learn(self, words: set[str]) -> None:
        """Remembers the ids of words; only a plain word's last token is one that ends words."""
        plain = [w for w in words if PLAIN.fullmatch(w)]
        text = " ".join(plain)
        if not text.isascii():
            for letter, read in self.letters.items():
                text = text.replace(letter, read)
        if plain:
            ids = np.array(self.model.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
            ends, packed = (4 * (np.flatnonzero(self.ends[ids]) + 1)).tolist(), ids.tobytes()
            self.known.update((w, packed[a:b]) for w, a, b in zip(plain, [0, *ends[:-1]], ends, strict=True))
        if len(plain) < len(words):
            other = list(words.difference(plain))
            found = self.tokenizer.encode_batch_fast(other, add_special_tokens=False)
            self.known.update((w, np.array(e.ids, "<u4").tobytes()) for w, e in zip(other, found, strict=True))

    def encode_all(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text as unsigned 32-bit integers; none for null."""
        words = pc.split_pattern(_spaced(texts), " ")
        coded = words.flatten().dictionary_encode()
        if len(self.known) > REMEMBERED:
            self.known = {"": b""}
        order = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = set(order).difference(self.known)
        self._learn(new)
        packed = list(map(self.known.__getitem__, order))
        for long in [w for w in new if len(w) > SHORT_WORD]:
            del self.known[long]
        # Each word's ids are copied from where they stand among those of all different words.
        every, sizes = np.frombuffer(b"".join(packed), "<u4"), np.array(list(map(len, packed)), np.int64) // 4
        at = coded.indices.to_numpy()
        lengths = sizes[at]
        ends = np.cumsum(lengths)
        places = np.repeat((np.cumsum(sizes) - sizes)[at] - ends + lengths, lengths)
        ids = every[places + np.arange(len(places))]
        bounds = np.concatenate([[0], ends])[words.offsets.to_numpy()]
        return [ids[a:b] for a, b in pairwise(bounds.tolist())]


def _spaced(texts: list[str | None]) -> pa.Array:
    """The texts with a space on both sides of each of the tokenizer's words, where they are plain."""
    spread = lambda plain: pc.replace_substring_regex(pa.array(plain, pa.large_string()), SPLIT_OFF, r" \1 ")
    flat = [(t or "").replace("\n", " ") for t in texts]
    whole = [PLAIN.fullmatch(t) is not None for t in flat]
    found = spread([t.lower() if w else None for t, w in zip(flat, whole, strict=True)])
    if all(whole):
        return found
    mixed = []
    for text in (t for t, w in zip(flat, whole, strict=True) if not w):
        parts = text.split(" ")
        own = spread([p.lower() if PLAIN.fullmatch(p) else None for p in parts]).to_pylist()
        mixed.append(" ".join([p if o is None else o for p, o in zip(parts, own, strict=True)]))
    return pc.replace_with_mask(found, pa.array([not w for w in whole]), pa.array(mixed, pa.large_string()))


@cache
def _encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


class Packer:
    """Places examples in sequences; ``add`` them, ``pack`` now and then, ``finish`` at the end."""

    def __init__(self, limits: Limits, first_sequence: int = 0):
        self.size = np.array([limits.tokens, limits.segments, limits.loss_tokens])
        self.sequence = first_sequence
        self.keys, self.ids, self.loss, self.starts, self.needs = [], [], [], [], []
        self.pieces: list[tuple] = []
        self.waiting = self.new = 0

    def full(self) -> bool:
        """Whether so much waits that it should be packed."""
        return self.new >= POOL_EXAMPLES or self.waiting >= POOL_TOKENS

    def add(self, key, ids: np.ndarray, loss: np.ndarray | None = None) -> None:
        """An example: its ids, and for each whether it bears loss (null: all do)."""
        self.keys.append(key)
        self.ids.append(ids)
        self.loss.append(None if loss is None else np.concatenate([[0], np.cumsum(loss)]))
        self.starts.append(0)
        self.waiting += len(ids)
        self.new += 1
        self.needs.append((len(ids), 1, len(ids) if loss is None else int(loss.sum())))

    def _room_for(self, i: int, left: int, left_loss: int) -> int:
        """How many of an example's next tokens fit into what is left."""
        start, most = self.starts[i], min(left, len(self.ids[i]) - self.starts[i])
        if self.loss[i] is None:
            return min(most, left_loss)
        sums = self.loss[i]
        return min(most, int(np.searchsorted(sums, sums[start] + left_loss, "right")) - 1 - start)

    def _place(self, i: int, length: int, offset: int) -> int:
        """Puts an example's next tokens into the open sequence; returns how many of them bear loss."""
        start, ids, sums = self.starts[i], self.ids[i], self.loss[i]
        loss = length if sums is None else int(sums[start + length] - sums[start])
        self.pieces.append((self.keys[i], start, length, loss, ids[start:start + length].tobytes(), len(ids),
                            self.sequence, offset))
        self.starts[i] += length
        return loss

    def pack(self, spare: int = 0) -> None:
        """Fills sequences until at most ``spare`` tokens wait."""
        most, segments, most_loss = (int(x) for x in self.size)
        tokens, _, loss = np.array(self.needs, np.int64).reshape(-1, 3).T.copy()
        # What no sequence can hold whole is cut first, so that it starts on a sequence of its own.
        large = np.flatnonzero((tokens > most) | (loss > most_loss)).tolist()
        while self.waiting > spare:
            left, left_segments, left_loss, offset = most, segments, most_loss, 0
            while left and left_segments and left_loss and self.waiting:
                if large and not offset:
                    i = large[-1]
                else:
                    fit = tokens * (left / most ** 2) + loss * (left_loss / most_loss ** 2) + left_segments / segments ** 2
                    fit[(tokens > left) | (loss > left_loss) | (tokens == 0)] = 0
                    i = int(fit.argmax())
                    if not fit[i]:
                        i = int(tokens.argmax())
                length = self._room_for(i, left, left_loss)
                if not length:
                    break
                bearing = self._place(i, length, offset)
                tokens[i] -= length
                loss[i] -= bearing
                if large and i == large[-1] and tokens[i] <= most and loss[i] <= most_loss:
                    large.pop()
                left, left_segments, left_loss = left - length, left_segments - 1, left_loss - bearing
                offset += length
                self.waiting -= length
            self.sequence += 1
        self.new = 0
        rest = np.flatnonzero(tokens).tolist()
        self.needs = [(int(tokens[i]), 1, int(loss[i])) for i in rest]
        for name in ("keys", "ids", "loss", "starts"):
            values = getattr(self, name)
            setattr(self, name, [values[i] for i in rest])

    def finish(self) -> None:
        """Places all that waits; the last tokens go into sequences of 2, 4, 8, ... tokens, which need no padding."""
        self.pack(int(self.size[0]) - 1)
        whole = self.size[0]
        while self.waiting:
            self.size[0] = 1 << (self.waiting.bit_length() - 1)
            self.pack(self.waiting - int(self.size[0]))
        self.size[0] = whole

    def take(self) -> list[tuple]:
        """The pieces placed since the last call."""
        pieces, self.pieces = self.pieces, []
        return pieces


def pack_examples(examples: DataFrame, key: str, parts: Column, tokenizer_path: str, limits: Limits = Limits(),
                  end_id: int = 1) -> DataFrame:
    """One row for each piece of an example, with the sequence and the offset where it stands.

    ``parts`` is an array of (text, bears_loss) structs: the turns of a
    conversation, say, of which only the answers bear loss. An example is the ids of its parts,
    each encoded on its own, and ``end_id``, which bears loss if the last part does. Null texts
    count as empty; an example without parts is its end alone.

    Returned are ``key``, ``start`` (the example's tokens before the piece),
    ``length``, ``loss_tokens``, ``ids`` (4 bytes each, little-endian),
    ``example_tokens``, ``sequence_id`` and ``offset``. Pieces of a sequence
    follow each other without a gap. Examples are cut where that fills a
    sequence; every token lies in one piece. All rows are packed, rows that
    repeat each for themselves, and an empty table gives none. Sequences are
    full unless their segments or loss tokens run out; those of a task's last
    tokens are shorter, a power of two long. The vocabulary's pieces must not
    hold white space.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = examples.sparkSession.sparkContext.broadcast(f.read())
    rows = examples.select(F.col(key).alias("key"), parts.alias("parts"))
    rows = rows.select("key", F.transform("parts", lambda p: p[rows.schema["parts"].dataType.elementType.names[0]]).alias(
        "texts"), F.transform("parts", lambda p: p[rows.schema["parts"].dataType.elementType.names[1]]).alias("loss"))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = _encoder(definition.value)
        packer = Packer(limits, TaskContext.get().partitionId() << 32)
        end = np.array([end_id], "<u4")

        def placed() -> pd.DataFrame:
            return pd.DataFrame(packer.take(), columns=["key", *[c.split()[0] for c in PIECES.split(", ")]])

        for batch in batches:
            for at in range(0, len(batch), 2048):
                part = batch.iloc[at:at + 2048]
                texts = [[] if t is None else list(t) for t in part["texts"]]
                ids = iter(encoder.encode_all([t for ts in texts for t in ts]))
                for k, ts, bears in zip(part["key"], texts, part["loss"], strict=True):
                    own = [next(ids) for _ in ts]
                    flags = [True] if bears is None or not len(bears) else [bool(b) for b in bears]
                    loss = None if all(flags) else np.repeat(
                        [*flags, flags[-1]], [*map(len, own), 1]).astype(np.int64)
                    packer.add(k, np.concatenate([*own, end]), loss)
                    if packer.full():
                        packer.pack(limits.tokens * SPARE)
                yield placed()
        packer.finish()
        yield placed()

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInPandas(pack, f"key {kind}, {PIECES}").withColumnRenamed("key", key)


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every token of ``documents`` stands in sequences of 2,048 tokens; all tokens bear loss."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = read_table(spark, tables_dir, "documents")
    text = F.array(F.struct(F.col("text").alias("text"), F.lit(True).alias("bears_loss")))
    return pack_examples(docs, "doc_id", text, path).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), F.col("example_tokens").alias("doc_tokens"),
        "sequence_id", "offset")
