"""Tokenizers of the public libraries, run over distinct pieces of text instead of whole texts.

A tokenizer that never joins characters across a single space gives the same
tokens for a text as for its pieces between such spaces. Most pieces are words
that recur, so encoding each distinct piece of a batch once saves most of the
work, and long texts need no more memory than short ones.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa

from pantau.llm.texts import ragged_take, text_bytes

#: Text that is encoded at a time: more holds more repeated words, and needs more memory.
ENCODE_BYTES = 2 << 20
#: Pieces whose ids a worker remembers from batch to batch, and the longest of them.
KNOWN_PIECES, KNOWN_LENGTH = 300_000, 64
#: Texts that the tokenizers library is given at a time.
ENCODED_TEXTS = 1024
#: Pieces that byte-level tokenizers don't split before merging bytes: Latin letters, digits, or signs but for apostrophes.
UNSPLIT = re.compile(r" ?(?:[A-Za-zÀ-ÖØ-öø-ɏ]+|[0-9]+|[!-&(-/:-@\[-`{-~]+)")
ID_BYTES = array("I").itemsize
#: ASCII characters that are no white space.
PLAIN = np.array([b > 32 and b != 127 for b in range(128)] + [False] * 128)
#: ASCII letters (1), digits (2) and other visible characters (3), which byte-level tokenizers never join; 0: all others.
CLASS = np.array([(1 if chr(b).isalpha() else 2 if chr(b).isdigit() else 3) if PLAIN[b] else 0 for b in range(256)], np.uint8)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """A tokenizer with ``encode`` for a list of texts, and whether it can be given pieces of a text.

    ``pieces``: "" if texts must stay whole; else what a piece starts with, in
    place of the space before it: " " or nothing ("drop").
    """

    def __init__(self, content: bytes, kind: str):
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.classes: np.ndarray | None = None
        if kind == ".model":
            from sentencepiece import SentencePieceProcessor

            model = SentencePieceProcessor(model_proto=content)
            names = (model.id_to_piece(i) for i in range(model.get_piece_size()))
            plain = model.normalize(" ﬁ  x ") == "▁▁ﬁ▁▁x▁" and not any(re.search("[^▁]▁", n) for n in names)
            self.pieces = "drop" if plain else ""
            self.encode = lambda texts: model.encode(texts, num_threads=1)
        elif kind == ".json":
            from tokenizers import Tokenizer

            model, said = Tokenizer.from_str(content.decode()), json.loads(content)
            split = said.get("pre_tokenizer") or {}
            plain = (split.get("type") == "ByteLevel" and split.get("use_regex", True)
                     and not split.get("add_prefix_space") and not said.get("normalizer"))
            self.pieces = " " if plain else ""
            # An encoding holds far more than its ids; only those of some texts are kept at a time.
            several = lambda texts: [e.ids for i in range(0, len(texts), ENCODED_TEXTS) for e in
                                     model.encode_batch_fast(texts[i:i + ENCODED_TEXTS], add_special_tokens=False)]
            self.encode = quick_encoder(model.model, several) if plain else several
            # Signs of special tokens don't end a piece, so these stay whole.
            self.classes = CLASS.copy()
            self.classes[[ord(c) for t in said.get("added_tokens", []) for c in t["content"] if c < "\x80" and not c.isalpha()]] = 0
        else:
            raise ValueError(f"no tokenizer library for files named *{kind}")

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text starts (one entry more than texts)."""
        found, index, first = self._encoded(texts)
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // ID_BYTES
        flat = np.frombuffer(b"".join(found), np.uint32)
        starts = np.concatenate([[0], np.cumsum(sizes[index])])[first]
        return flat[ragged_take((np.cumsum(sizes) - sizes)[index], sizes[index])], starts

    def counts(self, texts: pa.Array) -> np.ndarray:
        """The number of ids of each text."""
        found, index, first = self._encoded(texts)
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // ID_BYTES
        return np.diff(np.concatenate([[0], np.cumsum(sizes[index])])[first])

    def _ids_of(self, pieces: list[str]) -> list[bytes]:
        """Each piece's ids as 4-byte numbers. Only pieces that are not remembered are encoded.

        When half of the room is full, that half becomes the older one. Pieces
        that recur move on to the new half; the others are forgotten with theirs.
        """
        if len(self.known) > KNOWN_PIECES // 2:
            self.known, self.older = {}, self.known
        known, older = self.known, self.older
        found = [known.get(p) or older.get(p) for p in pieces]
        new = [p for p, ids in zip(pieces, found) if ids is None]
        fresh = iter([array("I", ids).tobytes() for ids in self.encode(new)])
        found = [next(fresh) if ids is None else ids for ids in found]
        known.update((p, ids) for p, ids in zip(pieces, found) if len(p) <= KNOWN_LENGTH)
        return found

    def _encoded(self, texts: pa.Array) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        """Ids of each distinct piece, the piece at each place, and the place where each text starts."""
        if not self.pieces:
            return self._ids_of(texts.fill_null("").to_pylist()), np.arange(len(texts)), np.arange(len(texts) + 1)
        cut, first = cut_at_spaces(texts, self.classes)
        coded = cut.dictionary_encode()
        pieces, index = coded.dictionary.to_pylist(), coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        if self.pieces == "drop":
            # A space at the start of a text is its own, not the one that a piece was cut at.
            leading = [i for i in first[:-1].tolist() if pieces[index[i]].startswith(" ")]
            own = [pieces[index[i]] for i in leading]
            index[leading] = len(pieces) + np.arange(len(leading))
            pieces = [p.removeprefix(" ") for p in pieces] + own
        return self._ids_of(pieces), index, first


def byte_of_letter() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: visible ones themselves, the others from U+0100 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def quick_encoder(merger, whole: Callable[[list[str]], list[list[int]]]) -> Callable[[list[str]], list[list[int]]]:
    """Encode pieces that the tokenizer wouldn't split with its byte merges alone (``merger``), and others with ``whole``."""
    letters = {b: letter for letter, b in byte_of_letter().items()}

    def encode(texts: list[str]) -> list[list[int]]:
        rest = iter(whole([t for t in texts if not UNSPLIT.fullmatch(t)]))
        return [[token.id for token in merger.tokenize(t.encode().decode("latin-1").translate(letters))] if UNSPLIT.fullmatch(t) else next(rest)
                for t in texts]

    return encode


@lru_cache(maxsize=2)
def encoder(content: bytes, kind: str) -> Encoder:
    """The encoder for a vocabulary file's content; Python workers keep it from task to task."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(content, kind)


def cut_at_spaces(texts: pa.Array, classes: np.ndarray | None = None) -> tuple[pa.Array, np.ndarray]:
    """Cut texts before each single space between plain characters; a piece keeps its space.

    Returns the pieces of all texts in a row, and the index of each text's
    first piece (one entry more than texts). Every text has a piece. Spaces
    beside other white space or beside characters outside ASCII don't cut. With
    ``classes``, which has the class of each byte or 0, spaces beside Latin, Greek or Cyrillic letters
    cut too, and texts are also cut between bytes of different classes, but not after an apostrophe, which may belong to the letters that follow.
    """
    data, starts = text_bytes(texts)
    space = np.zeros(len(data), bool)
    if len(data) > 2:
        plain = PLAIN[data]
        space[1:-1] = (data[1:-1] == 32) & plain[:-2] & plain[2:]
        if classes is not None:
            # Characters of two bytes from U+00C0 on are no white space either.
            lead = (data >= 0xC3) & (data <= 0xDF)
            before = plain[1:-1] | lead[:-2]
            space[2:-1] |= (data[2:-1] == 32) & before[:-1] & (plain[3:] | lead[3:])
            kind = classes[data]
            space[1:] |= (kind[1:] != kind[:-1]) & (kind[1:] > 0) & (kind[:-1] > 0) & (data[:-1] != 39)
        space[starts[starts < len(data)]] = False
        space[starts[starts > 0] - 1] = False
    cuts = np.flatnonzero(space)
    first = np.arange(len(starts)) + np.searchsorted(cuts, starts)
    offsets = np.sort(np.concatenate([starts, cuts]), kind="stable").astype(np.int32)
    return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data.tobytes())), first
