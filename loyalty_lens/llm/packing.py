"""Pack documents into training sequences under several limits at once.

A sequence may hold so many tokens, so many pieces and so many tokens that bear
loss. The next piece is always the waiting document whose needs point most in the
direction of what the sequence has left (the largest dot product). When no whole
document fits, one is cut, so sequences fill to the last token. Each partition packs
its own documents while they stream by; no document moves between machines.
"""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loyalty_lens.llm.words import WHITE_SPACE, Chunk, Words, hash_words, text_chunks

SEQUENCE_TOKENS = 2048
MOST_PIECES = 128
#: Documents that wait for a sequence at one time.
WAITING = 256
END_TOKEN = 1
#: Distinct words whose tokens a worker remembers.
REMEMBERED = 500_000

#: How a byte-level BPE vocabulary of this kind splits text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: UTF-8 beginnings of the white space outside ASCII, by their last-but-one bytes.
_WIDE_SPACE_LEADS = ((0xE1, 0x9A), (0xE2, 0x80), (0xE2, 0x81), (0xE3, 0x80))


def _word_cuts(chunk: Chunk) -> Words:
    """Cut texts before white space that follows something else. A byte-level tokenizer never joins across these places."""
    data, n = chunk.data, len(chunk.data)
    space = WHITE_SPACE[data]
    cut = np.zeros(n, bool)
    cut[1:] = space[1:] & ~space[:-1]
    cut[2:] &= data[:-2] != 0xC2
    for first, second in _WIDE_SPACE_LEADS:
        cut[3:] &= (data[:-3] != first) | (data[1:-2] != second)
    filled = np.flatnonzero(np.diff(chunk.offsets))
    cut[chunk.offsets[filled]] = True
    begin = np.flatnonzero(cut)
    return Words(begin, np.append(begin[1:], n), np.searchsorted(chunk.offsets, begin, "right") - 1)


class WordTokens:
    """Token ids of texts, asking the tokenizer once for each distinct word.

    ``ranks`` are the lines of a byte-level vocabulary: a token in base64 and its id.
    ``markers`` are texts with an id of their own, such as the end of a document, which
    crawled text may hold. They are taken out before anything else, as the vocabulary's own tokenizer does.
    """

    def __init__(self, ranks: bytes, markers: tuple[tuple[str, int], ...] = ()):
        import tiktoken

        tokens = {base64.b64decode(token): int(number) for token, number in map(bytes.split, ranks.splitlines())}
        self.tokenizer = tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=tokens, special_tokens=dict(markers))
        self.markers = [text.encode() for text, _ in markers]
        self.token_bytes = np.zeros(max(tokens.values()) + 1, np.int64)
        self.token_bytes[list(tokens.values())] = [len(token) for token in tokens]
        self._forget()

    def _forget(self) -> None:
        self.known, self.start, self.length = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _tokens(self, data: np.ndarray) -> np.ndarray:
        return np.array(self.tokenizer.encode_ordinary(data.tobytes().decode("utf-8", "replace")), np.uint32)

    def _learn(self, chunk: Chunk, words: Words, new: np.ndarray, hashes: np.ndarray) -> None:
        """Remember the ids of some words of the chunk. ``hashes`` ascends.

        Words from within a text can be tokenized in one go, one after another; the
        tokens' lengths in bytes tell where each word's tokens begin. A text's first
        and last word may lack the white space that keeps neighbours apart.
        """
        inner = np.zeros(len(new), bool)
        middle = (new > 0) & (new < len(words.row) - 1)
        at = new[middle]
        inner[middle] = (words.row[at - 1] == words.row[at]) & (words.row[at + 1] == words.row[at])
        size = words.end[new] - words.begin[new]
        length = np.zeros(len(new), np.int64)
        ends = np.cumsum(size[inner])
        joined = chunk.data[np.repeat(words.begin[new[inner]] - ends + size[inner], size[inner]) + np.arange(ends[-1] if len(ends) else 0)]
        ids = self._tokens(joined)
        length[inner] = np.diff(np.searchsorted(np.cumsum(self.token_bytes[ids]), ends, "right"), prepend=0)
        alone = [self._tokens(chunk.data[words.begin[k] : words.end[k]]) for k in new[~inner]]
        length[~inner] = [len(x) for x in alone]
        start = np.zeros(len(new), np.int64)
        for some, offset in ((inner, len(self.ids)), (~inner, len(self.ids) + len(ids))):
            start[some] = offset + np.cumsum(length[some]) - length[some]
        self.ids = np.concatenate([self.ids, ids, *alone])
        place = np.searchsorted(self.known, hashes)
        self.known, self.start, self.length = (np.insert(a, place, b) for a, b in ((self.known, hashes), (self.start, start), (self.length, length)))

    def _marked(self, chunk: Chunk) -> set[int]:
        """Texts that hold a marker."""
        data, rows = chunk.data.tobytes(), set()
        for marker in self.markers:
            at = data.find(marker)
            while at >= 0:
                row = int(np.searchsorted(chunk.offsets, at, "right")) - 1
                # What begins in one text and ends in the next is no marker.
                if at + len(marker) <= chunk.offsets[row + 1]:
                    rows.add(row)
                    at = data.find(marker, int(chunk.offsets[row + 1]))
                else:
                    at = data.find(marker, at + 1)
        return rows

    def encode(self, chunk: Chunk) -> list[np.ndarray]:
        """The ids of each text of a chunk."""
        if not len(chunk.data):
            return [np.zeros(0, np.uint32)] * len(chunk)
        ids = self._encode_words(chunk)
        for row in self._marked(chunk):
            text = chunk.data[chunk.offsets[row] : chunk.offsets[row + 1]].tobytes().decode("utf-8", "replace")
            ids[row] = np.array(self.tokenizer.encode(text, allowed_special="all"), np.uint32)
        return ids

    def _encode_words(self, chunk: Chunk) -> list[np.ndarray]:
        words = _word_cuts(chunk)
        distinct, first, which = np.unique(hash_words(chunk.data, words), return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED:
            self._forget()
        at = np.searchsorted(self.known, distinct)
        new = np.ones(len(distinct), bool)
        new[at < len(self.known)] = self.known[at[at < len(self.known)]] != distinct[at < len(self.known)]
        if new.any():
            self._learn(chunk, words, first[new], distinct[new])
            at = np.searchsorted(self.known, distinct)
        start, length = self.start[at][which], self.length[at][which]
        ends = np.cumsum(length)
        ids = self.ids[np.repeat(start - ends + length, length) + np.arange(ends[-1])]
        sizes = np.bincount(words.row, length, len(chunk)).astype(np.int64)
        return np.split(ids, np.cumsum(sizes)[:-1])


@lru_cache(maxsize=1)
def _encoder(ranks: bytes, markers: tuple[tuple[str, int], ...]) -> WordTokens:
    """One encoder for all tasks of a worker."""
    return WordTokens(ranks, markers)


class Packer:
    """Fills one sequence after another from the waiting documents.

    ``emit`` gets each piece as (document, start, length, loss tokens, sequence, offset).
    """

    def __init__(self, emit: Callable, tokens: int, pieces: int, loss: int):
        self.emit, self.limits = emit, np.array([tokens, pieces, loss])
        self.documents: list = []
        # What each waiting document still needs: tokens, one piece, loss tokens.
        self.needs = np.zeros((WAITING, 3), np.int64)
        self.starts = np.zeros(WAITING, np.int64)
        self.sequence, self.open, self.left = 0, [], self.limits.copy()

    def add(self, document: object, tokens: int, prompt_tokens: int) -> None:
        if len(self.documents) == WAITING:
            self._place()
            while len(self.documents) == WAITING:
                self._place()
        k = len(self.documents)
        self.documents.append(document)
        self.needs[k], self.starts[k] = (tokens, 1, tokens - prompt_tokens), 0

    def _place(self) -> None:
        """Put the best waiting piece into the open sequence, whole if any fits, and close the sequence when it is full."""
        needs = self.needs[: len(self.documents)]
        direction = (needs / self.limits) @ (self.left / self.limits)
        fits = (needs <= self.left).all(axis=1)
        k = int(np.argmax(np.where(fits, direction, -1.0) if fits.any() else direction))
        tokens, _, loss = (int(x) for x in needs[k])
        # A document begins with the tokens that bear no loss; a cut takes those first.
        free = tokens - loss
        length = min(tokens, int(self.left[0]), free + int(self.left[2]))
        if length:
            taken_loss = max(0, length - free)
            self.open.append((self.documents[k], int(self.starts[k]), length, taken_loss))
            self.left -= (length, 1, taken_loss)
            self.needs[k] -= (length, 0, taken_loss)
            self.starts[k] += length
        if length == tokens:
            last = self.documents.pop()
            if k < len(self.documents):
                self.documents[k], self.needs[k], self.starts[k] = last, self.needs[len(self.documents)], self.starts[len(self.documents)]
        if not length or not self.left[:2].all():
            self._close()

    def _close(self) -> None:
        """Write the open sequence. One that is not full becomes sequences of powers of two, which need no padding."""
        rest, offset = int(self.limits[0] - self.left[0]), 0
        room = rest if rest == self.limits[0] else 1 << rest.bit_length() >> 1
        for document, start, length, loss in self.open:
            free = length - loss
            while length:
                part = min(length, room - offset)
                part_loss = max(0, part - free)
                self.emit(document, start, part, part_loss, self.sequence, offset)
                start, length, free, offset, rest = start + part, length - part, max(0, free - part), offset + part, rest - part
                if offset == room:
                    self.sequence, offset, room = self.sequence + 1, 0, 1 << rest.bit_length() >> 1
        self.open, self.left = [], self.limits.copy()

    def finish(self) -> None:
        while self.documents:
            self._place()
        if self.open:
            self._close()


_FIELDS = ("doc_id", "start", "length", "loss_tokens", "doc_tokens", "sequence_id", "offset", "token_bytes")


def _pack_partition(ranks: bytes, markers: tuple[tuple[str, int], ...], id_type: pa.DataType, limits: tuple[int, int, int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, rows = _encoder(ranks, markers), []
        first_sequence = TaskContext.get().partitionId() << 33

        def emit(document, start, length, loss, sequence, offset):
            doc_id, ids = document
            rows.append((doc_id, start, length, loss, len(ids), first_sequence + sequence, offset, ids[start : start + length].tobytes()))

        def written() -> pa.RecordBatch:
            columns = list(zip(*rows, strict=True))
            rows.clear()
            kinds = [id_type, *[pa.int64()] * 6, pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], _FIELDS)

        packer = Packer(emit, *limits)
        for batch in batches:
            for chunk in text_chunks(batch.column("text")):
                prompts = text_chunks(batch.column("prompt").slice(chunk.first, len(chunk)), 1 << 62)
                before = encoder.encode(next(prompts))
                names = batch.column("doc_id").slice(chunk.first, len(chunk)).to_pylist()
                for name, prompt, ids in zip(names, before, encoder.encode(chunk), strict=True):
                    ids = np.concatenate([prompt, ids, [END_TOKEN]]).astype("<u4")
                    packer.add((name, ids), len(ids), len(prompt))
                if rows:
                    yield written()
        packer.finish()
        if rows:
            yield written()

    return run


def pack_documents(
    documents: DataFrame, tokenizer_file: str | None = None, sequence_tokens: int = SEQUENCE_TOKENS,
    most_pieces: int = MOST_PIECES, most_loss_tokens: int | None = None,
) -> DataFrame:
    """Tokenize documents and lay them out in sequences.

    ``documents`` has doc_id and text, and may have prompt: text before the
    document whose tokens bear no loss. Each document ends with END_TOKEN. Returns
    one row per piece: doc_id, start, length, loss_tokens, doc_tokens (of the whole
    document), sequence_id, offset, and token_bytes (ids as little-endian 32-bit
    integers). Null texts are empty and still have their end token. Repeated rows
    are packed each. The tokenizer file defaults to byte_bpe_50k.tiktoken
    in TOKENIZER_DIR and is sent to the workers, with the added tokens of the .json file beside it.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(tokenizer_file, "rb") as file:
        ranks = file.read()
    with open(os.path.splitext(tokenizer_file)[0] + ".json", encoding="utf-8") as file:
        markers = tuple((token["content"], token["id"]) for token in json.load(file)["added_tokens"])
    prompt = F.col("prompt").cast("string") if "prompt" in documents.columns else F.lit(None).cast("string")
    source = documents.select("doc_id", prompt.alias("prompt"), "text")
    id_type = source.schema["doc_id"].dataType.simpleString()
    arrow_type = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[id_type]
    limits = (sequence_tokens, most_pieces, most_loss_tokens or sequence_tokens)
    return source.mapInArrow(
        _pack_partition(ranks, markers, arrow_type, limits),
        f"doc_id {id_type}, start bigint, length bigint, loss_tokens bigint, doc_tokens bigint, sequence_id bigint, offset bigint, token_bytes binary",
    )
