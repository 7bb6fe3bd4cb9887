"""Token ids of whole texts, encoded once per distinct word.

The vocabulary splits text at white space before anything else, so a text's ids are the
ids of its white-space-separated chunks in a row. Most chunks of a corpus repeat; each
Python worker encodes a chunk the first time it meets it and looks it up afterwards.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Chunks remembered by one Python worker (about 150 bytes each); the memory is then
#: started afresh, which costs time and changes no id.
MAX_REMEMBERED = 1_000_000

#: Chunks that are looked through for new words at once. While the vocabulary encodes words, it
#: holds many times their size.
CHUNKS_AT_ONCE = 4096

#: Bytes of text encoded in one go; bounds the working memory of a task. A longer text is
#: still encoded whole, in a slice of its own.
SLICE_BYTES = 8 << 20

_encoders: dict[str, WordEncoder] = {}


class WordEncoder:
    """Looks up the ids of white-space-free chunks, encoding each distinct one once.

    A trailing run of stops and commas, and the case of ASCII letters, cannot change how
    the rest of a chunk is split, so ``Word,`` reuses what ``word`` and ``,`` gave. New
    all-letter words are encoded together; the vocabulary marks where each of them ends.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def _encode(self, chunk: str) -> bytes:
        ids = self.tokenizer.encode(chunk, add_special_tokens=False).ids
        return np.array(ids, dtype="<u4").tobytes()

    def _parts(self, chunk: str) -> tuple[str, str]:
        """The chunk as a core and a trailing run of punctuation, ASCII in lower case unless that
        would turn it into a special token."""
        core = chunk.rstrip(".,!?")
        if not core or not core[-1].isalpha():
            core = chunk
        low = core.lower()
        if low != core and core.isascii() and not any(token in low for token in self.special):
            return low, chunk[len(core):]
        return core, chunk[len(core):]

    def _learn_words(self, words: list[str]) -> None:
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, dtype="<u4")
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        if len(ends) == len(words):
            data, at = ids.tobytes(), 0
            for word, end in zip(words, (ends * 4).tolist(), strict=True):
                self.known[word] = data[at:end]
                at = end

    def _learn(self, chunks: list[str]) -> None:
        known = self.known
        new = {chunk: self._parts(chunk) for chunk in chunks if chunk not in known}
        words = [core for core in {core for core, _ in new.values()} if core not in known and core.isalpha()]
        if words:
            self._learn_words(words)
        for chunk, parts in new.items():
            for part in parts:
                if part not in known:
                    known[part] = self._encode(part)
            known[chunk] = known[parts[0]] + known[parts[1]]

    def __call__(self, chunks: list[str]) -> list[bytes]:
        for at in range(0, len(chunks), CHUNKS_AT_ONCE):
            self._learn(chunks[at:at + CHUNKS_AT_ONCE])
        known = self.known
        return [known[chunk] for chunk in chunks]


def _encoder(path: str) -> WordEncoder:
    if path not in _encoders:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _encoders[path] = WordEncoder(path)
    encoder = _encoders[path]
    if len(encoder.known) > MAX_REMEMBERED:
        encoder.known.clear()
    return encoder


def encode_texts(texts: pa.Array, path: str, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(ids, bounds): the ids of all texts in a row, text ``i`` at ``bounds[i]:bounds[i + 1]``.

    A null text counts as empty. With ``end_id`` every text, the empty ones too, ends with
    that id.
    """
    encoder = _encoder(path)
    words = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
    if end_id is not None:
        counts = np.diff(words.offsets.to_numpy())
    flat = words.flatten().dictionary_encode()
    codes = flat.indices.to_numpy()
    pieces = encoder(flat.dictionary.to_pylist())
    lengths = np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces)) // 4
    if end_id is not None:  # one more chunk, placed after the last word of each text
        ends = np.cumsum(counts)
        codes = np.insert(codes, ends, len(pieces))
        pieces.append(np.array([end_id], dtype="<u4").tobytes())
        lengths = np.append(lengths, 1)
        word_bounds = np.concatenate(([0], ends + np.arange(1, len(ends) + 1)))
    else:
        word_bounds = words.offsets.to_numpy() - words.offsets[0].as_py() if len(words) else np.zeros(1, np.int64)
    pool = np.frombuffer(b"".join(pieces), dtype="<u4")
    starts = np.cumsum(lengths) - lengths
    taken = lengths[codes]
    placed = np.concatenate(([0], np.cumsum(taken)))
    ids = pool[np.repeat(starts[codes] - placed[:-1], taken) + np.arange(placed[-1])]
    return ids, placed[word_bounds]


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch cut into runs of rows with at most ``max_bytes`` of text each (one row at
    least)."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    at, total = 0, 0
    for i, size in enumerate(sizes):
        if i > at and total + size > max_bytes:
            yield batch.slice(at, i - at)
            at, total = i, 0
        total += int(size)
    if at < len(sizes):
        yield batch.slice(at)


def vocabulary_file(name: str) -> str:
    """The path of a vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
