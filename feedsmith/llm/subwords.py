"""Subword tokenizers applied word by word.

Neither kind of vocabulary used here has a token that runs from a word into the white space after
it, so a text's tokens are the tokens of its words joined. Each distinct word is encoded once per
worker and then looked up, which is several times faster than encoding every text in full.
"""

from __future__ import annotations

import json
import math
import os
import re
from array import array
from operator import sub

import numpy as np

#: Words a worker remembers; the memory is emptied between batches when it holds more.
REMEMBERED_WORDS = 400_000

# The characters with the Unicode property White_Space, which the byte-level pattern's \s means.
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_WHITE_RUN = re.compile(f"[{WHITE_SPACE}]{{2}}|^ | $")
_WORD = re.compile(f"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+$")
_SPACED_WORD = re.compile(" *[^ ]+| +$")

# The split pattern of byte-level vocabularies.
_BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def tokenizer_file(name: str) -> str:
    """A file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class _Remembered(dict):
    """Values by word, computed at first use."""

    def __init__(self, compute):
        super().__init__()
        self._compute = compute

    def __missing__(self, word):
        value = self[word] = self._compute(word)
        return value

    def trim(self) -> None:
        if len(self) > REMEMBERED_WORDS:
            self.clear()


class ByteLevelIds:
    """Token ids of a ``tokenizers`` byte-level BPE file, as little-endian 32-bit bytes.

    Ids equal ``Tokenizer.encode(text, add_special_tokens=False)``. Where merges are ranked by
    token id, as in the usual vocabularies, words are encoded by tiktoken's faster merge loop;
    otherwise, and in texts that hold a special token's string, by tokenizers itself.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self._specials = [token["content"] for token in spec.get("added_tokens", [])]
        ranks = _merge_ranks(spec)
        if ranks is None:
            self._words = _Remembered(self._encode_in_full)
        else:
            import tiktoken

            encoding = tiktoken.Encoding(
                "words", pat_str=_BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={}
            )
            self._words = _Remembered(lambda word: _packed(encoding.encode_ordinary(word)))

    def _encode_in_full(self, text: str) -> bytes:
        return _packed(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def encode(self, text: str) -> bytes:
        if any(special in text for special in self._specials):
            return self._encode_in_full(text)
        if _WHITE_RUN.search(text):
            words = _WORD.findall(text)
        else:
            first, *rest = text.split(" ")
            words = [first, *[" " + word for word in rest]]
        return b"".join(map(self._words.__getitem__, words))

    def trim(self) -> None:
        self._words.trim()


def _packed(ids: list[int]) -> bytes:
    return b"".join(i.to_bytes(4, "little") for i in ids)


def _byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


def _merge_ranks(spec: dict) -> dict[bytes, int] | None:
    """Token ids by token bytes if merging by id gives the same tokens as the list of merges."""
    model, splitter = spec["model"], spec.get("pre_tokenizer") or {}
    plain = spec.get("normalizer") is None and splitter.get("type") == "ByteLevel"
    if not plain or splitter.get("add_prefix_space") or model.get("ignore_merges"):
        return None
    vocabulary = model["vocab"]
    pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
    merged = [vocabulary["".join(pair)] for pair in pairs]
    if any(a >= b for a, b in zip(merged, merged[1:])):
        return None
    alphabet, specials = _byte_alphabet(), {t["content"] for t in spec.get("added_tokens", [])}
    return {
        bytes(alphabet[c] for c in token): i for token, i in vocabulary.items() if token not in specials
    }


class PieceCounts:
    """Token counts of a SentencePiece model, for a text and for each of its prefixes.

    Counts equal ``len(SentencePieceProcessor.encode(text[:k]))``. A prefix's tokens are those of a
    shorter prefix and one more, and only one last token fits the token before it, so one pass over
    the characters gives the counts of all prefixes.

    Inside a token, the count nearly always grows in a way that only the token before it decides. So one
    pass serves each pair of neighbouring tokens, and a word's counts are put together from its pairs.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self._model = model = SentencePieceProcessor(model_file=path)
        pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        probe = "\ufb01\u00b2 A\u00a0\u3000b"
        unchanged = model.normalize(probe) == "▁" + probe.replace(" ", "▁")
        self._by_word = unchanged and not any("▁" in piece.lstrip("▁") for piece in pieces)
        #: The text of each token by its id; '' for bytes and control tokens.
        self._texts = [
            "" if model.is_control(i) or model.is_unknown(i) or model.is_byte(i) else piece
            for i, piece in enumerate(pieces)
        ]
        self._scores = {piece: model.get_score(i) for i, piece in enumerate(self._texts) if piece}
        endings: dict[str, set[int]] = {}
        for piece in self._scores:
            endings.setdefault(piece[-4:], set()).add(len(piece))
        #: Lengths that a piece can have, from the longest, by the last four characters before its end.
        self._lengths = _Remembered(lambda tail: sorted(
            {size for start in range(len(tail)) for size in endings.get(tail[start:], ())}, reverse=True
        ))
        self._has_bytes = any(map(model.is_byte, range(len(pieces))))
        #: Tokens that begin with a space, and those that are spaces only.
        self._spaced = {i for i, piece in enumerate(self._texts) if piece[:1] == "▁"}
        self._blank = {i for i in self._spaced if not self._texts[i].strip("▁")}
        self._halves = _Remembered(self._last_merge)
        self._fits = _Remembered(self._stay_apart)
        #: Stands for the token before a word's first one. Its text is empty.
        self._none = model.unk_id()
        self._alone = _Remembered(lambda piece: self._extended(piece, [""], [0]))
        self._pairs = _Remembered(self._steps_after)
        self._words: dict[str, bytes] = {}

    def _merged(self, text: str, least: int = 1) -> list[str]:
        """The pieces of a short text: the neighbours that make the best piece are joined first, until
        ``least`` parts are left."""
        parts = list(text)
        while len(parts) > least:
            scores = [self._scores.get(a + b, -math.inf) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == -math.inf:
                break
            at = scores.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _last_merge(self, piece: str) -> tuple[str, str] | None:
        """The two parts that a piece is joined from last; None if it doesn't arise from its characters,
        or before a part of its own could."""
        parts = self._merged(piece, 2)
        if len(parts) > 2 or any(len(part) > 1 and (
            self._scores[part] <= self._scores[piece] or self._halves[part] is None
        ) for part in parts):
            return None
        return tuple(parts)

    def _stay_apart(self, pair: tuple[str, str]) -> bool:
        """Whether the text of two pieces (the first may be empty) is encoded as these two.

        Going back in time, the later of the two pieces' last merges is undone, and the parts that then
        touch at the border must not make a piece that would have been joined before that merge."""
        left, right = pair
        scores, halves = self._scores, self._halves
        if halves[left] is None or halves[right] is None:
            return self._merged(left + right) == [part for part in pair if part]
        if not left:
            return True
        of_left = scores[left] if len(left) > 1 else math.inf
        of_right = scores[right] if len(right) > 1 else math.inf
        if left + right in scores:
            return False
        while of_left < math.inf or of_right < math.inf:
            if of_left < of_right:
                undone, left = of_left, halves[left][1]
                of_left = scores[left] if len(left) > 1 else math.inf
                joined_first = scores.get(left + right, -math.inf) > undone
            else:  # of equal merges the left one comes first
                undone, right = of_right, halves[right][0]
                of_right = scores[right] if len(right) > 1 else math.inf
                joined_first = scores.get(left + right, -math.inf) >= undone
            if joined_first:
                return False
        return True

    def _extended(self, text: str, last: list[str], counts: list[int]) -> tuple[list[str], list[int]] | None:
        """The last pieces and token counts of the text's prefixes, from those of its first prefixes."""
        scores, fits, lengths = self._scores, self._fits, self._lengths
        for end in range(len(last), len(text) + 1):
            for size in lengths[text[end - 4 if end > 4 else 0 : end]]:
                start = end - size
                if start < 0:
                    continue
                piece = text[start:end]
                if piece in scores and fits[last[start], piece]:
                    last.append(piece)
                    counts.append(counts[start] + 1)
                    break
            else:
                unknown = text[end - 1]
                if unknown in scores:
                    return None
                # A character without a piece counts by its bytes, or a run of them as one token.
                size = len(unknown.encode()) if self._has_bytes else int(last[-1] != "" or end == 1)
                last.append("")
                counts.append(counts[-1] + size)
        return last, counts

    def _steps_after(self, pair: tuple[int, int]) -> tuple[bytes, tuple[str, ...]] | None:
        """By how much the count grows with each character of the second token, and the pieces other than the first
        token that the two begin with meanwhile. None if their characters don't give these two tokens."""
        before, text = self._texts[pair[0]], self._texts[pair[1]]
        if self._model.is_byte(pair[1]):
            # The first byte of a character begins with as many ones as the character has bytes, or with none.
            ones = 8 - (int(self._model.id_to_piece(pair[1])[1:-1], 16) ^ 0xFF).bit_length()
            return array("i", [] if ones == 1 else [ones or 1]).tobytes(), ()
        known = self._alone[before]
        known = known and self._extended(before + text, known[0].copy(), known[1].copy())
        if not known or "" in known[0][1:] or known[0][-1] != text or known[1][-1] != (2 if before else 1):
            return None
        (last, counts), size, others = known, len(before), set()
        if before:
            for end in range(size + 1, len(last)):
                while end > len(last[end]):
                    end -= len(last[end])
                others.add(last[end])
        return array("i", map(sub, counts[size + 1 :], counts[size:])).tobytes(), tuple(others - {before})

    def _joined_steps(self, ids: list[int]) -> bytes | None:
        """The steps of a word with these tokens; None if a prefix changes more of them than the last whole one."""
        steps, pairs, far, near = [], self._pairs, self._none, self._none
        for token in ids:
            known = pairs[near, token]
            if known is None:
                return None
            grown, others = known
            for piece in others:
                if not self._fits[self._texts[far], piece]:
                    return None
            steps.append(grown)
            far, near = near, token
        return b"".join(steps)

    def _prefix_counts(self, word: str) -> list[int] | None:
        """Token counts of the word's prefixes from the empty one on, with the space before it."""
        known = self._extended("▁" + word.replace(" ", "▁"), [""], [0])
        return known[1][1:] if known else None

    def _steps(self, word: str, ids: list[int]) -> bytes:
        """By how much the count grows with the space before the word and with each character, for a word with
        these tokens."""
        steps = self._joined_steps(ids) if self._by_word and ids else None
        if steps is not None:
            return steps
        counts = self._prefix_counts(word) if self._by_word else None
        if counts is None or word and counts[-1] != len(ids):
            counts = [1, *(len(self._model.encode(word[:end])) for end in range(1, len(word) + 1))]
        return array("i", map(sub, counts, [0, *counts])).tobytes()

    def _learn(self, words: list[str]) -> None:
        """Remember the steps of a text's new words. The library encodes them as one text."""
        new = [word for word in dict.fromkeys(words) if word not in self._words]
        ids = self._model.encode(" ".join(new)) if self._by_word else []
        spaced, blank = self._spaced, self._blank
        starts = [at for at, token in enumerate(ids) if token in spaced and not (at and ids[at - 1] in blank)]
        if len(starts) == len(new):
            tokens = [ids[start:end] for start, end in zip(starts, [*starts[1:], len(ids)])]
        else:
            tokens = self._model.encode(new, num_threads=1)
        for word, of_word in zip(new, tokens):
            self._words[word] = self._steps(word, of_word)

    def running(self, text: str) -> np.ndarray:
        """The token counts of all prefixes: entry k is that of ``text[:k]``."""
        if self._by_word:
            text = text.replace("▁", " ")
            plain = "  " not in text and text[:1] != " "
            words = text.split(" ") if plain else [word[1:] for word in _SPACED_WORD.findall(" " + text)]
        else:
            words = [text]
        self._learn(words)
        counts = np.cumsum(np.frombuffer(b"".join(map(self._words.__getitem__, words)), np.intc))
        counts[0] = 0
        return counts

    def total(self, text: str) -> int:
        return int(self.running(text)[-1])

    def trim(self) -> None:
        if len(self._words) > REMEMBERED_WORDS:
            self._words.clear()
        self._alone.trim()
        self._pairs.trim()
        self._fits.trim()
        self._halves.trim()
        self._lengths.trim()
