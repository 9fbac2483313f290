"""Token ids of texts, for tokenizers read from a file of the ``tokenizers`` library."""

from __future__ import annotations

import os
from collections.abc import Iterable
from itertools import chain, filterfalse

import numpy as np

from quire.worker import kept

# Memory for words whose ids a Python worker remembers; beyond that it starts afresh.
REMEMBERED_BYTES = 100 << 20
_ENTRY_BYTES = 150  # of a word and its ids, beside their own lengths
# Texts whose new words are looked up together.
TEXTS_AT_ONCE = 100


def tokenizer_json(path: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The tokenizer file's content, read once where the job is started.

    ``path`` is the file; without it, ``name`` is looked up in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], name)
    with open(path, encoding="utf-8") as file:
        return file.read()


class TextEncoder:
    """Texts to ids as little-endian unsigned 32-bit bytes.

    A tokenizer that drops white space gives a text the ids of its words, one after the
    other.  Such a tokenizer is asked once per distinct word, which repeated words make
    several times faster; any other gets whole texts.
    """

    def __init__(self, spec: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(spec)
        one = lambda text: self._tokenizer.encode(text, add_special_tokens=False).ids
        self._by_word = one("Ab c\n. d, ") == [i for part in ("Ab", "c", ".", "d", ",") for i in one(part)]
        # Ids that end a word; with them the ids of many words can be told apart.
        ends = [i for token, i in self._tokenizer.get_vocab().items() if token.endswith("</w>")]
        self._ends = np.zeros(self._tokenizer.get_vocab_size() + 1, bool)
        self._ends[ends] = True
        self._known: dict[bytes, bytes] = {}
        self._bytes = 0

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        texts = [text or "" for text in texts]
        if not self._by_word:
            found = self._tokenizer.encode_batch(texts, add_special_tokens=False)
            return [np.array(e.ids, "<u4").tobytes() for e in found]
        out: list[bytes] = []
        for i in range(0, len(texts), TEXTS_AT_ONCE):
            # Bytes split at ASCII white space alone, where every tokenizer of this kind splits too.
            words = [text.encode().split() for text in texts[i : i + TEXTS_AT_ONCE]]
            new = set(filterfalse(self._known.__contains__, chain.from_iterable(words)))
            self._bytes += sum(map(len, new)) * 2 + _ENTRY_BYTES * len(new)
            if self._bytes > REMEMBERED_BYTES:
                self._known.clear()
                self._bytes = 0
                new = set(chain.from_iterable(words))
            self._learn(new)
            get = self._known.__getitem__
            out.extend(b"".join(map(get, w)) for w in words)
        return out

    def _learn(self, words: set[bytes]) -> None:
        """Remember the ids of ``words``.

        A full stop or comma behind letters is a token of its own, so the letters' ids serve both.
        """
        marked = {w for w in words if w[-1:] in (b".", b",") and w[:-1].decode().isalpha()}
        self._ask((words - marked) | {w[:-1] for w in marked}.difference(self._known) | {b".", b","})
        self._known.update((w, self._known[w[:-1]] + self._known[w[-1:]]) for w in marked)

    def _ask(self, words: set[bytes]) -> None:
        texts = {w: w.decode() for w in words}
        letters = [w for w, text in texts.items() if text.isalpha()]
        for group, by_end in ((letters, True), ([w for w in words if not texts[w].isalpha()], False)):
            found = self._tokenizer.encode(" ".join(texts[w] for w in group), add_special_tokens=False)
            ids = np.array(found.ids, "<u4")
            # A word of letters has one end at least; as many ends as words means one each.
            cuts = np.flatnonzero(self._ends[ids]) + 1 if by_end else ()
            if len(cuts) != len(group):
                at = np.fromiter((start for start, _ in found.offsets), np.int64, len(ids))
                cuts = np.searchsorted(at, np.cumsum([len(texts[w]) + 1 for w in group]))
            raw, cuts = ids.tobytes(), [0, *(4 * np.asarray(cuts, np.int64)).tolist()]
            self._known.update(zip(group, (raw[a:b] for a, b in zip(cuts, cuts[1:]))))


def encoder(spec: str) -> TextEncoder:
    """This Python worker's encoder for the tokenizer, made once."""
    return kept(("encoder", hash(spec)), lambda: TextEncoder(spec))
