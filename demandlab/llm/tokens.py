"""Token ids of whole texts from a tokenizer file of the ``tokenizers`` library.

A byte-level tokenizer cuts a text into words before it looks for tokens, so
the ids of a text are those of its words. Many of these cuts show in the UTF-8
bytes alone. A text column is cut there in one go; each worker encodes a
different piece once and remembers it, which is several times faster than
encoding every text anew.
"""

from __future__ import annotations

import os
from array import array
from functools import cache
from itertools import islice
from string import punctuation

import numpy as np
import pyarrow as pa

from demandlab.llm.words import text_bytes

BYTE_BPE = "byte_bpe_50k.json"
_MOST_WORDS = 750_000
# Longer pieces, as of scripts without spaces, hardly come again.
_LONGEST_KNOWN = 64
_AT_ONCE = 20_000


def _cut_rules() -> np.ndarray:
    """For a byte as the first, second and third of three: the rules, one a bit, that it fits.

    Where all three fit one of the first four rules, there is a cut before the
    second byte, with the fifth there is one behind it:
    white space after anything else in ASCII; signs after letters or digits;
    letters or digits after a sign, but for the apostrophe of "it's"; one white
    space before a word, after any character beyond ASCII (which may be white
    space too, and a run of it is cut before its last); a line end before a word.
    """
    byte = np.arange(256)
    space = (byte == 0x20) | (byte >= 0x09) & (byte <= 0x0D)
    alnum = np.array([x < 0x80 and chr(x).isalnum() for x in byte])
    ascii_, sign = byte < 0x80, (byte < 0x80) & ~space & ~alnum
    # White space beyond ASCII starts with one of these four bytes.
    word = ~space & ~np.isin(byte, (0xC2, 0xE1, 0xE2, 0xE3))
    every = np.ones(256, bool)
    rules = [(ascii_ & ~space, space, every), (alnum, sign, every), (sign & (byte != ord("'")), alnum, every),
             (~ascii_, space, word), (~space, byte == 0x0A, word)]
    return np.array([sum(fits[k].astype(np.uint8) << bit for bit, fits in enumerate(rules)) for k in range(3)], np.uint8)


_RULES = _cut_rules()
_BEYOND_ASCII, _BEHIND = 8, 16


def read_tokenizer(path: str | None = None) -> str:
    """The content of a tokenizer file; by default the byte-level BPE in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], BYTE_BPE), encoding="utf-8") as file:
        return file.read()


class Encoder:
    def __init__(self, definition: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # The same model for words that are already written as it knows them, one a line.
        self.by_line = Tokenizer(self.tokenizer.model)
        self.by_line.pre_tokenizer = pre_tokenizers.CharDelimiterSplit("\n")
        self.words: dict[str, bytes] = {}
        self.shown = {ord("\n"): "\n"}
        cutter = self.tokenizer.pre_tokenizer
        # Other tokenizers cut words by rules of their own; they get whole texts.
        self.by_word = (isinstance(cutter, pre_tokenizers.ByteLevel) and cutter.use_regex and not cutter.add_prefix_space
                        and self.tokenizer.normalizer is None and all(x.special for x in self.tokenizer.get_added_tokens_decoder().values()))

    def _ids(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _letters(self, words: list[str]) -> dict[str, bytes]:
        """Ids of letters, with or without a space before them, which the tokenizer never cuts before it looks for tokens."""
        text = "\n".join(words)
        for x in set(text):
            if ord(x) not in self.shown:  # how the model writes the character's bytes
                self.shown[ord(x)] = "".join(piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(x))
        found = self.by_line.encode(text.translate(self.shown), add_special_tokens=False)
        ids = array("I", found.ids).tobytes()
        ends = (4 * np.cumsum(np.bincount(np.array(found.word_ids, np.int64), minlength=len(words)))).tolist()
        return {word: ids[start:end] for word, start, end in zip(words, [0, *ends], ends)}

    def _other(self, piece: str) -> bytes:
        """Ids of a piece that is not of letters alone."""
        letters = piece.rstrip(punctuation)  # letters end where a sign begins
        if self.by_word and letters != piece and letters.removeprefix(" ").isalpha():
            return (self.words.get(letters) or self._letters([letters])[letters]) + self._ids(piece[len(letters):])
        return self._ids(piece)

    def _new(self, pieces: list[str]) -> dict[str, bytes]:
        """Ids of pieces between two cuts; as many as there is room for are remembered."""
        letters = [x for x in pieces if self.by_word and x.removeprefix(" ").isalpha()]
        found = {}
        for at in range(0, len(letters), _AT_ONCE):
            found |= self._letters(letters[at:at + _AT_ONCE])
        found |= {x: self._other(x) for x in pieces if x not in found}
        room = max(0, _MOST_WORDS - len(self.words))
        self.words.update(islice(((x, ids) for x, ids in found.items() if len(x) <= _LONGEST_KNOWN), room))
        return found

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where the pieces of all texts begin, and the end of the last."""
        cut = np.zeros(len(data) + 1, bool)
        if self.by_word and len(data) > 2:
            fits = _RULES[0][data[:-2]] & _RULES[1][data[1:-1]] & _RULES[2][data[2:]]
            # What follows a text's last byte is not part of it.
            fits[offsets[(offsets > 1) & (offsets < len(data))] - 2] &= ~np.uint8(_BEYOND_ASCII)
            cut[1:-2] = fits & (_BEHIND - 1) > 0
            cut[2:-1] |= fits >= _BEHIND
        cut[offsets] = True
        return np.flatnonzero(cut)

    def encode_all(self, texts: pa.Array, end: bytes = b"") -> pa.LargeBinaryArray:
        """Each text's ids as little-endian unsigned 32-bit integers, and ``end`` behind them; null reads as empty."""
        data, offsets = text_bytes(texts)
        cuts = self._cuts(data, offsets)
        pieces = pa.Array.from_buffers(pa.large_string(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(data)]).dictionary_encode()
        words = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = self._new([x for x in words if x not in self.words])
        ids = [new[x] if x in new else self.words[x] for x in words]
        to = np.searchsorted(cuts, offsets[1:])
        picked = np.insert(pieces.indices.to_numpy(), to, len(ids))
        found = pa.array([*ids, end], pa.large_binary()).take(pa.array(picked))
        bounds = np.frombuffer(found.buffers()[1], np.int64)[np.concatenate(([0], to + np.arange(1, len(to) + 1)))]
        return pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(bounds), found.buffers()[2]])

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        return self.encode_all(pa.array([text], pa.large_string()))[0].as_py()


@cache
def encoder(definition: str) -> Encoder:
    """The worker's encoder, kept from task to task with the words it knows."""
    return Encoder(definition)
