"""Token ids of whole texts, encoding each distinct word only once per worker.

For tokenizers that split at white space before merging, the ids of a text are
the ids of its words in order. Most words of a corpus repeat. Arrow therefore
reduces many texts to their distinct words, a task looks each of those up once and
sends only unseen ones to the tokenizers library, and numpy puts the ids in place.
"""

from __future__ import annotations

import functools
import re
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Distinct words that a worker process keeps (roughly 200 bytes each). Half of
# them are dropped at a time, those not met lately; they are then encoded anew.
MAX_WORDS = 500_000

# Texts are encoded in groups of about so many characters.
GROUP_CHARS = 4_000_000

# Words sent to the merge model in one call.
CALL_WORDS = 2_000

# Western letters, perhaps with a comma or full stop. Composing accents changes
# none of these, and each has one lower-case letter.
_LETTERS = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ]+[,.]?").fullmatch


class WordEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids with one tokenizer file.

    The file must describe a byte-level merge model with word ends that composes
    accents, lower-cases, drops white space and keeps punctuation apart from letters.
    """

    def __init__(self, tokenizer_file: str, max_words: int = MAX_WORDS):
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self._whole = Tokenizer.from_file(tokenizer_file)
        # The normaliser and the splitting pattern change nothing in lower-case
        # words of letters, so those go to the merge model directly.
        self._plain = Tokenizer.from_file(tokenizer_file)
        self._plain.normalizer = normalizers.Sequence([])
        self._plain.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        # Which ids end a word.
        suffix = self._plain.model.end_of_word_suffix
        self._closes = np.zeros(self._plain.get_vocab_size(), bool)
        self._closes[[i for token, i in self._plain.get_vocab().items() if token.endswith(suffix)]] = True
        self._known: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}
        self._max_words = max_words
        self._forget()

    def _forget(self) -> None:
        """Start a new table; words of the last one move over when they are met."""
        self._older, self._known = self._known, {"": b""}
        self._encode_mixed([",", "."])

    def encode(self, texts) -> list[bytes]:
        """Ids of each text as bytes; null and empty texts give no ids."""
        out: list[bytes] = []
        group: list[str] = []
        chars = 0
        for text in texts:
            group.append(text or "")
            chars += len(group[-1])
            if chars >= GROUP_CHARS:
                out += self._encode_group(group)
                group, chars = [], 0
        return out + self._encode_group(group)

    def _encode_group(self, texts: list[str]) -> list[bytes]:
        if len(self._known) > self._max_words // 2:
            self._forget()
        split = pc.split_pattern(pc.replace_substring(pa.array(texts, pa.large_string()), "\n", " "), " ")
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        known, older = self._known, self._older
        new = []
        for word in distinct:
            if word in known:
                continue
            if word in older:
                known[word] = older[word]
            else:
                new.append(word)
        # "Word," shares the ids of "word" and ",".
        lettered = list(filter(_LETTERS, new))
        self._encode_plain(list({w.rstrip(",.").lower() for w in lettered}.difference(known)))
        self._encode_mixed(list(set(new).difference(lettered)))
        for word in lettered:
            ids = known[word.rstrip(",.").lower()]
            known[word] = ids + known[word[-1]] if word[-1] in ",." else ids
        return _in_place([known[word] for word in distinct], words.indices.to_numpy(),
                         pc.list_value_length(split).to_numpy())

    def _encode_mixed(self, words: list[str]) -> None:
        encodings = self._whole.encode_batch_fast(words, add_special_tokens=False)
        for word, encoding in zip(words, encodings):
            self._known[word] = array("I", encoding.ids).tobytes()

    def _encode_plain(self, words: list[str]) -> None:
        calls = [words[at:at + CALL_WORDS] for at in range(0, len(words), CALL_WORDS)]
        encodings = self._plain.encode_batch_fast(calls, is_pretokenized=True, add_special_tokens=False)
        for call, encoding in zip(calls, encodings):
            ids = np.array(encoding.ids, np.uint32)
            ends = 4 * np.flatnonzero(self._closes[ids]) + 4
            ids, start = ids.tobytes(), 0
            for word, end in zip(call, ends.tolist()):
                self._known[word] = ids[start:end]
                start = end


def _in_place(ids: list[bytes], words: np.ndarray, words_per_text: np.ndarray) -> list[bytes]:
    """The ids of each text, from those of the distinct words and the texts' words."""
    sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
    flat, starts = np.frombuffer(b"".join(ids), np.uint32), np.cumsum(sizes) - sizes
    sizes, starts = sizes[words], starts[words]
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    whole = flat[np.repeat(starts - (ends - sizes), sizes) + np.arange(total)].tobytes()
    stops = 4 * np.append(0, ends)[np.cumsum(np.append(0, words_per_text))]
    return [whole[a:b] for a, b in zip(stops.tolist(), stops[1:].tolist())]


@functools.lru_cache(maxsize=2)
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """The worker process's encoder for this file, kept between tasks."""
    return WordEncoder(tokenizer_file)
