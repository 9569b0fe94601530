"""Reads SentencePiece model files and encodes and decodes with the tokenizers library.

The model file is a protobuf message. Its pieces, scores and settings are
rebuilt as a tokenizer: normaliser, the marker that stands for a space, the
unigram or merge model, and bytes for characters without a piece.
"""

from __future__ import annotations

import functools
import os
import re
import struct
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field

SPACE = "▁"

# Numbers that the message format gives to model and piece kinds.
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, BYTE = 1, 2, 3, 4, 6

# A run of spaces with the word after it: no piece reaches from one to the next.
SEGMENT = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and raw values of a protobuf message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 0x7F) << shift
            shift += 7
            if byte < 0x80:
                return value

    while at < len(message):
        tag = number()
        if tag & 7 == 0:
            yield tag >> 3, number()
            continue
        size = {1: 8, 5: 4}.get(tag & 7) or number()
        yield tag >> 3, message[at:at + size]
        at += size


@dataclass
class PieceModel:
    """What a SentencePiece model file says."""

    pieces: list[str] = field(default_factory=list)
    scores: list[float] = field(default_factory=list)
    kinds: list[int] = field(default_factory=list)
    model_type: int = UNIGRAM
    byte_fallback: bool = False
    charsmap: bytes = b""
    space_first: bool = True
    merge_spaces: bool = True

    @classmethod
    def read(cls, path: str) -> PieceModel:
        with open(path, "rb") as file:
            return cls.parse(file.read())

    @classmethod
    def parse(cls, data: bytes) -> PieceModel:
        model = cls()
        for number, value in _fields(data):
            own = dict(_fields(value)) if number in (1, 2, 3) else {}
            if number == 1:
                model.pieces.append(own.get(1, b"").decode())
                model.scores.append(struct.unpack("<f", own.get(2, bytes(4)))[0])
                model.kinds.append(own.get(3, NORMAL))
            elif number == 2:
                model.model_type = own.get(3, UNIGRAM)
                model.byte_fallback = bool(own.get(35, 0))
            elif number == 3:
                model.charsmap = own.get(2, b"")
                model.space_first = bool(own.get(3, 1))
                model.merge_spaces = bool(own.get(4, 1))
        return model

    def splits_at_spaces(self) -> bool:
        """Whether no piece has a space after another character."""
        return not any(SPACE in piece.lstrip(SPACE) for piece in self.pieces)

    def merges(self) -> list[tuple[str, str]]:
        """Pairs to merge, best first: every way to make a piece from two others."""
        known = {p: i for i, p in enumerate(self.pieces) if self.kinds[i] in (NORMAL, USER_DEFINED)}
        ranked = sorted((-self.scores[whole], known[piece[:cut]], known[piece[cut:]])
                        for piece, whole in known.items() for cut in range(1, len(piece))
                        if piece[:cut] in known and piece[cut:] in known)
        return [(self.pieces[left], self.pieces[right]) for _, left, right in ranked]


class PieceTokenizer:
    """Encodes and decodes texts like the SentencePiece library does."""

    def __init__(self, model: PieceModel, reference=None, max_segments: int = 500_000):
        """``reference`` may be a SentencePieceProcessor for the same file.

        Every distinct word is then encoded by both, and those that differ are
        kept in ``differing``.
        """
        from tokenizers import Tokenizer, models, normalizers

        self.model = model
        unknown = model.kinds.index(UNKNOWN)
        if model.model_type == UNIGRAM:
            core = models.Unigram(list(zip(model.pieces, model.scores)), unknown, model.byte_fallback)
        elif model.model_type == BPE:
            core = models.BPE({p: i for i, p in enumerate(model.pieces)}, model.merges(),
                              unk_token=model.pieces[unknown], fuse_unk=True,
                              byte_fallback=model.byte_fallback)
        else:
            raise ValueError("only unigram and merge models are supported")
        self._core = Tokenizer(core)
        steps = [normalizers.Precompiled(model.charsmap)] if model.charsmap else []
        if model.merge_spaces:
            steps += [normalizers.Strip(), normalizers.Replace(re_pattern(" {2,}"), " ")]
        self._steps = normalizers.Sequence(steps) if steps else None
        self._split = SEGMENT.findall if model.splits_at_spaces() else lambda text: [text]
        self._known: dict[str, bytes] = {}
        self._max_segments = max_segments
        self._reference = reference
        self.differing: set[str] = set()
        self._bytes = [
            bytes([int(p[3:5], 16)]) if k == BYTE else b"" if k == CONTROL
            else " ⁇ ".encode() if k == UNKNOWN else p.replace(SPACE, " ").encode()
            for p, k in zip(model.pieces, model.kinds)]

    def segments(self, text: str | None) -> list[str]:
        """The normalised text, cut where no piece can reach across."""
        text = text or ""
        if self._steps:
            text = self._steps.normalize_str(text)
        if text and self.model.space_first:
            text = " " + text
        return self._split(text.replace(" ", SPACE))

    def encode(self, texts) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; null counts as empty."""
        split = [self.segments(t) for t in texts]
        segments = set().union(*split)
        new = [s for s in segments if s not in self._known]
        if len(self._known) + len(new) > self._max_segments:
            self._known, new = {}, list(segments)
        # One call for the whole batch, which the library spreads over its threads.
        for segment, encoding in zip(new, self._core.encode_batch_fast(new, add_special_tokens=False)):
            self._known[segment] = array("I", encoding.ids).tobytes()
        if self._reference:
            self._compare(new)
        return [b"".join(map(self._known.__getitem__, s)) for s in split]

    def _compare(self, segments: list[str]) -> None:
        """Compare what the library would put after its own leading space."""
        words = [s for s in segments if s[0] == SPACE] if self.model.space_first else segments
        texts = [w.replace(SPACE, " ")[self.model.space_first:] for w in words]
        for word, text, ids in zip(words, texts, self._reference.encode(texts, num_threads=1)):
            if text and array("I", ids).tobytes() != self._known[word]:
                self.differing.add(word)

    def agrees(self, text: str | None) -> bool:
        """Whether no word of an encoded text differs from the reference."""
        return not self.differing or self.differing.isdisjoint(self.segments(text))

    def decode(self, ids: bytes) -> str:
        """The text that ids (as ``encode`` returns them) stand for."""
        text = b"".join(map(self._bytes.__getitem__, memoryview(ids).cast("I"))).decode(errors="replace")
        return text.removeprefix(" ") if self.model.space_first else text


def re_pattern(pattern: str):
    from tokenizers import Regex

    return Regex(pattern)


@functools.lru_cache(maxsize=2)
def piece_tokenizer(path: str, threads: bool = False, compare: bool = False) -> PieceTokenizer:
    """The worker process's tokenizer for this file, kept between tasks.

    ``threads`` lets one call use all cores; leave it off where Spark already
    runs a task per core. ``compare`` checks words against the SentencePiece
    library.
    """
    from sentencepiece import SentencePieceProcessor

    os.environ["TOKENIZERS_PARALLELISM"] = str(threads).lower()
    reference = SentencePieceProcessor(model_file=path) if compare else None
    return PieceTokenizer(PieceModel.read(path), reference)
