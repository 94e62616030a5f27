"""Token ids of texts by a public tokenizer file, with words that recur encoded once."""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: White space that a tokenizer may join, so that a cut inside it could change the tokens (RE2).
_LONG_RUN = r"[\s\x0b\x1c-\x1f\x{85}\p{Z}]{2}([\s\x0b\x1c-\x1f\x{85}\p{Z}]|\z)"
#: ASCII letters in lower case and white space as spaces, which word-level vocabularies do anyway.
_PLAIN = bytes(32 if 9 <= b <= 13 else b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Western letters, then ASCII punctuation: what every pre-tokenizer here takes as one piece each.
_WORD = r"[A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-`{-~]*)"
_CACHED_WORDS = 200_000


def _byte_characters() -> dict[int, int]:
    """The characters that byte-level vocabularies write for bytes: printable ones for themselves."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    return {b: 256 + k for k, b in enumerate(b for b in range(256) if b not in shown)}


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids, as the tokenizer does on whole texts.

    Byte-level and word-level vocabularies split a text into words before merging, and a
    word's ids do not depend on its neighbours. For those kinds a text is cut before spaces and
    line ends, each different part of a batch is encoded once, and its ids are remembered.
    Plain words go straight to the vocabulary's merges. Other kinds, and texts where a cut
    could fall inside a run of white space, are encoded whole.
    """

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._model = self._tokenizer.model
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        split = config.get("pre_tokenizer") or {}
        steps = split.get("pretokenizers", [split])
        plain_bytes = steps[-1].get("type") == "ByteLevel" and not steps[-1].get("add_prefix_space")
        self._by_bytes = len(steps) == 1 and plain_bytes and steps[0].get("use_regex", True) and not config.get("normalizer")
        self._by_words = (
            len(steps) == 2 and plain_bytes and steps[0].get("type") == "Split" and steps[0].get("behavior") == "Removed"
            and steps[0].get("invert") is True and r"[^\s\p{L}\p{N}]+" in steps[0]["pattern"].get("Regex", "")
        )
        self._word = re.compile((r"(\n?)( ?" if self._by_bytes else " (") + _WORD)
        self._characters = _byte_characters()
        self._ids: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}  # what was remembered before _ids was last full

    def vocabulary(self) -> dict[str, int]:
        """Every token with its id, as the tokenizer file writes it."""
        return self._tokenizer.get_vocab(with_added_tokens=True)

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", x.ids).tobytes() for x in found]

    def _merged(self, piece: str) -> list[int]:
        """The ids of one piece of the pre-tokenizer."""
        if piece.isascii():  # printable, but for a leading space or line end
            shown = piece.replace(" ", "Ġ").replace("\n", "Ċ")
        else:
            shown = piece.encode().decode("latin-1").translate(self._characters)
        return [token.id for token in self._model.tokenize(shown)]

    def _encode_parts(self, parts: list[str]) -> list[bytes]:
        """The ids of each part; only parts that are not plain words need the pre-tokenizer."""
        out, rest = [], []
        for at, part in enumerate(parts):
            ids: list[int] = []
            if word := self._word.fullmatch(part):
                for piece in word.groups():
                    if piece:
                        ids += self._merged(piece.lower() if self._by_words else piece)
            else:
                rest.append(at)
            out.append(array("I", ids).tobytes())
        for at, found in zip(rest, self._encode([parts[at] for at in rest]), strict=True):
            out[at] = found
        return out

    def _remembered(self, words: list[str]) -> list[bytes]:
        """The ids of words that follow a space or begin with a line end."""
        if len(self._ids) > _CACHED_WORDS:
            self._older, self._ids = self._ids, {}
        new = [w for w in words if w not in self._ids]
        self._ids.update((w, self._older[w]) for w in new if w in self._older)
        new = [w for w in new if w not in self._ids]
        self._ids.update(zip(new, self._encode_parts([w if w[:1] == "\n" else " " + w for w in new]), strict=True))
        return [self._ids[w] for w in words]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, without special tokens; their strings are ordinary text."""
        if not texts or not (self._by_bytes or self._by_words):
            return self._encode(texts)
        column = pa.array(texts, pa.large_string())
        whole: list[int] = []
        if self._by_words:
            _, offsets, data = column.buffers()
            plain = pa.py_buffer(data.to_pybytes().translate(_PLAIN)) if data else data
            # A space before the first word puts it on a par with all others.
            column = pc.replace_substring_regex(pa.LargeStringArray.from_buffers(len(column), offsets, plain), r"\A", " ")
        else:
            unsafe = pc.match_substring_regex(column, _LONG_RUN)
            whole = np.flatnonzero(unsafe.to_numpy(zero_copy_only=False)).tolist()
            column = pc.replace_substring(pc.if_else(unsafe, "", column), "\n", " \n")
        parts = pc.split_pattern(column, " ")
        firsts = parts.offsets.to_numpy()
        words = parts.values.dictionary_encode()
        which = words.indices.to_numpy()
        known = self._remembered(words.dictionary.to_numpy(zero_copy_only=False).tolist())

        size = np.array([len(x) // 4 for x in known])
        count = size[which]
        count[firsts[:-1]] = 0  # the first part of a text follows no space
        ends = np.cumsum(count)
        places = np.repeat((np.cumsum(size) - size)[which] - (ends - count), count) + np.arange(ends[-1])
        ids = np.frombuffer(b"".join(known), "<u4")[places].tobytes()
        cuts = (4 * np.concatenate([[0], ends])[firsts]).tolist()
        heads = self._encode_parts(parts.values.take(pa.array(firsts[:-1])).to_pylist())
        out = [head + ids[a:b] for head, a, b in zip(heads, cuts, cuts[1:], strict=False)]
        for at, found in zip(whole, self._encode([texts[at] for at in whole]), strict=True):
            out[at] = found
        return out


@lru_cache(maxsize=4)
def encoder(path: str) -> Encoder:
    """One encoder for each tokenizer file and process."""
    return Encoder(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=4)
def token_bytes(path: str) -> pa.Array:
    """The bytes that each id of a byte-level vocabulary stands for."""
    vocabulary = encoder(path).vocabulary()
    byte_of = {chr(c): b for b, c in _byte_characters().items()} | {chr(b): b for b in range(256) if b not in _byte_characters()}
    known = [b""] * (max(vocabulary.values()) + 1)
    for token, number in vocabulary.items():
        known[number] = bytes(byte_of[c] for c in token)
    return pa.array(known, pa.large_binary())
