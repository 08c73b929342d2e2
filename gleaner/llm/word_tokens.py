"""Token ids of whole texts from a tokenizer that never joins text across white space."""

from __future__ import annotations

import json
import os

import numpy as np
import regex
import tiktoken

_CACHED_WORDS = 350_000
# Printable characters up to U+024F: composed already, and lower-cased one by one.
_PLAIN = regex.compile(r"[\n\x21-\x7e\xa1-\xac\xae-\u024f]+")


def tokenizer_file(path: str | None, name: str) -> str:
    """``path``, or file ``name`` in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


def _merges(settings: dict) -> tuple[tiktoken.Encoding | None, regex.Pattern | None]:
    """A faster encoder of plain words with a tokenizer's own ranks, and its split pattern.

    It applies where ids rise with the merges and each word's last symbol carries the
    suffix ``</w>``, written here as a space behind the word; otherwise None.
    """
    model, split = settings["model"], settings["pre_tokenizer"].get("pretokenizers", [{}])[0]
    merged = ["".join(x) for x in model.get("merges", [])]
    vocab = model["vocab"]
    if (model.get("end_of_word_suffix") != "</w>" or "Regex" not in split.get("pattern", {})
            or [vocab[x] for x in merged] != list(range(512, 512 + len(merged)))):
        return None, None
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves
    hidden = [b for b in range(256) if b not in set(shown)]
    byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    ranks = {bytes(byte[c] for c in t.removesuffix("</w>")) + b" " * t.endswith("</w>"): i
             for t, i in vocab.items() if i < 512 + len(merged)}
    ranks[b" "] = max(vocab.values()) + 3  # never a result: the suffix joins its letter first
    own = tiktoken.Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})
    return own, regex.compile(split["pattern"]["Regex"])


class WordEncoder:
    """Encodes text word by word and remembers the ids of the words met.

    Exact for tokenizers that drop white space and split on it before merging: the
    ids of a text are then the ids of its words, one after the other. Strings of
    special tokens in a text are ordinary text.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._merges, self._parts = _merges(json.loads(self._tokenizer.to_str()))
        self._line_end = self._merges.encode_ordinary("\n ")[0] if self._merges else None
        self._known: dict[bytes, bytes] = {}
        self._older: dict[bytes, bytes] = {}

    def _ids(self, words: list[bytes]) -> dict[bytes, bytes]:
        """The ids of words not met before."""
        lines = b"\n".join(words).decode("utf-8", "replace")
        if not self._merges or not _PLAIN.fullmatch(lines):
            plain = [bool(self._merges and _PLAIN.fullmatch(w.decode("utf-8", "replace"))) for w in words]
            others = [w for w, p in zip(words, plain) if not p]
            coded = self._tokenizer.encode_batch([w.decode("utf-8", "replace") for w in others],
                                                 add_special_tokens=False)
            found = {w: np.array(x.ids, "<u4").tobytes() for w, x in zip(others, coded)}
            words = [w for w, p in zip(words, plain) if p]
            return found | self._ids(words) if words else found
        # One line for each word; a line's end is a symbol of its own, which no word holds.
        pieces = self._parts.sub(r"\g<0> ", lines.lower() + "\n").replace("\n", "\n ")
        ids = np.array(self._merges.encode_ordinary(pieces), "<u4")
        ends = (4 * np.flatnonzero(ids == self._line_end)).tolist()
        data = ids.tobytes()
        return {w: data[i:j] for w, i, j in zip(words, [0, *[x + 4 for x in ends]], ends)}

    def encode(self, text: bytes) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers."""
        if len(self._known) > _CACHED_WORDS:  # the words in use come back from the older half
            self._known, self._older = {}, self._known
        words, known, older = text.split(), self._known, self._older
        parts = list(map(known.get, words))
        if older and None in parts:
            for i in [i for i, x in enumerate(parts) if x is None]:
                if (ids := older.get(words[i])) is not None:
                    parts[i] = known[words[i]] = ids
        if None in parts:
            new = list({words[i]: None for i, x in enumerate(parts) if x is None})
            own = self._ids(new)
            known.update(own)
            parts = [own[words[i]] if x is None else x for i, x in enumerate(parts)]
        return b"".join(parts)
