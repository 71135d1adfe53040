"""Token ids of whole texts, by a byte-level BPE tokenizer file.

The tokenizer splits a text before it merges bytes, and always does so at certain
places, such as a single space between two words. So texts are cut there, each distinct piece of a batch is encoded once, and the ids are put
together again: the same ids as for the whole text, at a fraction of the time.
A token added to the vocabulary, such as <|endoftext|>, is found in texts before all else, so no cut goes through one.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from ledgerspark.llm.shingles import text_blocks

END_ID = 0
#: Distinct pieces an encoder remembers between batches before it starts afresh.
REMEMBERED = 500_000
#: Texts are cut in blocks of about this size.
BLOCK_BYTES = 8 << 20

#: Classes of bytes: 1 letters a-z and A-Z, 2 digits and punctuation but the apostrophe, 3 first byte of a letter from
#: U+00C0 to U+00FF, 4 the apostrophe, 0 all others (white space and bytes whose character must be looked at whole).
_CLASS = np.zeros(256, dtype=np.uint8)
_CLASS[0x21:0x7F] = 2
_CLASS[[*range(65, 91), *range(97, 123)]] = 1
_CLASS[0x27], _CLASS[0xC3] = 4, 3
_SIGNS = (0x97, 0xB7)  # second bytes of the two signs among those letters


def tokenizer_path(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """``name`` in ``folder``, which is ``TOKENIZER_DIR`` of the environment unless given."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _pieces(data: np.ndarray, offsets: np.ndarray, added: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """The block's bytes cut where the tokenizer always cuts, and each text's first piece.

    That is at the texts' borders, before a single space and around a single
    line feed between visible characters, and between a letter and a following
    punctuation mark other than an apostrophe. ``added`` tokens stay whole,
    with what is next to them, as some take in white space.
    """
    kind = _CLASS[data]
    signs = np.flatnonzero(kind == 3)
    kind[signs[np.isin(data[np.minimum(signs + 1, len(data) - 1)], _SIGNS)]] = 0
    ends = kind.copy()  # the class of the character that ends at a byte
    letters = np.flatnonzero(kind[:-1] == 3) + 1
    ends[letters] = 1
    gap = np.flatnonzero((data == 32) | (data == 10))
    gap = gap[(gap > 0) & (gap < len(data) - 1)]
    gap = gap[(ends[gap - 1] > 0) & (kind[gap + 1] > 0)]
    marks = np.flatnonzero((ends[:-1] == 1) & (kind[1:] == 2) & ((data[1:] < 48) | (data[1:] > 57))) + 1
    bounds = np.zeros(len(data) + 1, dtype=bool)
    for cut in (gap, gap[data[gap] == 10] + 1, marks):
        bounds[cut] = True
    text = data.tobytes() if added else b""
    for token in added:
        at = text.find(token)
        while at >= 0:
            bounds[at:at + len(token) + 1] = False
            at = text.find(token, at + 1)
    bounds[offsets] = True
    bounds = np.flatnonzero(bounds)
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    pieces = pa.Array.from_buffers(pa.string(), len(bounds) - 1, buffers) if len(data) else pa.array([], pa.string())
    return pieces, np.searchsorted(bounds, offsets)


class Encoder:
    """Encodes columns of texts; one for each Python worker."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.added = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._forget()

    def _forget(self) -> None:
        self.number: dict[str, int] = {}
        self.ids, self.sizes, self.starts, self.used = np.empty(1 << 16, np.uint32), np.empty(0, np.int64), np.empty(0, np.int64), 0

    def _learn(self, pieces: list[str]) -> None:
        encoded = [e.ids for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        total = int(sizes.sum())
        if self.used + total > len(self.ids):
            self.ids = np.concatenate([self.ids[:self.used], np.empty(max(total, len(self.ids)), np.uint32)])
        self.ids[self.used:self.used + total] = np.fromiter((i for e in encoded for i in e), np.uint32, total)
        self.starts = np.concatenate([self.starts, self.used + np.cumsum(sizes) - sizes])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.used += total
        self.number.update(zip(pieces, range(len(self.number), len(self.number) + len(pieces))))

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text (null: none) with ``END_ID`` behind them."""
        for data, offsets in text_blocks(texts, BLOCK_BYTES):
            pieces, first = _pieces(data, offsets, self.added)
            coded = pieces.dictionary_encode()
            distinct = coded.dictionary.to_pylist()
            if len(self.number) + len(distinct) > REMEMBERED:
                self._forget()
            if new := [p for p in distinct if p not in self.number]:
                self._learn(new)
            known = np.fromiter(map(self.number.__getitem__, distinct), np.int64, len(distinct))
            which = known[coded.indices.to_numpy()] if len(distinct) else np.empty(0, np.int64)
            sizes = self.sizes[which]
            ends = np.cumsum(sizes)
            ids = self.ids[np.repeat(self.starts[which] - (ends - sizes), sizes) + np.arange(int(sizes.sum()))]
            at = np.concatenate([[0], ends])[first]
            for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
                yield np.append(ids[a:b], np.uint32(END_ID))


_encoders: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """The worker's encoder for a tokenizer file."""
    if path not in _encoders:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _encoders[path] = Encoder(path)
    return _encoders[path]
