"""Token ids of many texts, with each distinct word encoded once and remembered."""

from __future__ import annotations

import os
import re
from collections import deque
from collections.abc import Iterable, Iterator

import numpy as np

#: Encoded words that a worker keeps at most.
REMEMBERED_WORDS = 1_500_000
#: Words handed to the tokenizer as one text.
WORDS_AT_ONCE = 500
#: Batches whose words stay when room is made.
RECENT_BATCHES = 8
END_MARKS = ".,;:!?"


def read_tokenizer(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """A tokenizer's definition; ``folder`` defaults to the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


class _Encoder:
    """Encodes the words of texts, and remembers the ids of the latest ones.

    A subclass says how to cut texts into words whose ids, put in a row, are the text's.
    """

    #: Stands in front of a word that follows another character directly.
    _inside = ""

    def __init__(self, tokenizer_json: str, remembered: int = REMEMBERED_WORDS) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task a core already
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.remembered = remembered
        self.known: dict[str, bytes] = {}
        self.recent: deque[dict[str, bytes]] = deque(maxlen=RECENT_BATCHES)

    def _coded(self, words: list[str]) -> Iterable[bytes]:
        raise NotImplementedError

    def _look_up(self, split: list[list[str]]) -> tuple[dict[str, bytes | None], set[str]]:
        """The ids of a batch's words, and which words aren't known."""
        words = set().union(*split)
        ids = dict(zip(words, map(self.known.get, words)))
        return ids, {word for word, known in ids.items() if known is None}

    def _learn(self, ids: dict[str, bytes | None], new: set[str]) -> None:
        """Encode ``new``, the words that a batch's ``ids`` lack, and add them there."""
        if len(self.known) + len(new) > self.remembered:
            # Most words occur once in a corpus; the frequent ones are among the latest.
            kept = set(ids).union(*self.recent)
            if len(kept) > self.remembered // 2:
                kept = ids
            self.known = {w: self.known[w] for w in kept if w in self.known}
        self.recent.append(ids)
        # Marks that end a word after a letter have ids of their own, so the word is looked
        # up without them. (A letter outside Latin-1 may change into one with an accent apart.)
        ended = {}
        for word in new:
            stem = word.rstrip(END_MARKS)
            if len(stem) < len(word) and stem and stem[-1].isalpha() and stem[-1] <= "\xff":
                ended[word] = stem, self._inside + word[len(stem):]
        fresh = list((new - ended.keys()).union(*ended.values()).difference(self.known))
        self.known.update(zip(fresh, self._coded(fresh), strict=True))
        for word, (stem, marks) in ended.items():
            self.known[word] = self.known[stem] + self.known[marks]
        ids.update(zip(new, map(self.known.__getitem__, new)))

    @staticmethod
    def _joined(split: list[list[str]], ids: dict[str, bytes]) -> list[bytes]:
        # A batch's own words are few enough to stay in the processor's cache.
        return [b"".join(map(ids.__getitem__, words)) for words in split]


class WordEncoder(_Encoder):
    """For tokenizers that use white space only as a separator."""

    def _coded(self, words: list[str]) -> Iterable[bytes]:
        # Joined words cost less than single ones; each token's offset tells its word.
        for i in range(0, len(words), WORDS_AT_ONCE):
            part = words[i:i + WORDS_AT_ONCE]
            coded = self.tokenizer.encode(" ".join(part), add_special_tokens=False)
            ids = np.array(coded.ids, "<u4").tobytes()
            starts = np.array([o[0] for o in coded.offsets], np.int64)
            cuts = 4 * np.searchsorted(starts, np.cumsum([len(w) + 1 for w in part]))
            since = 0
            for cut in cuts.tolist():
                yield ids[since:cut]
                since = cut

    def encode(self, texts: list[str]) -> list[bytes]:
        """Per text its ids as little-endian unsigned 32-bit numbers."""
        split = [t.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")
                 for t in texts]
        ids, new = self._look_up(split)
        self._learn(ids, new)
        return self._joined(split, ids)


class SpacedEncoder(_Encoder):
    """For byte-level tokenizers, where a blank belongs to the word that follows it.

    No token spans the place where white space follows another character, so texts are
    cut there. Words that follow a single blank are kept without it, words that follow a
    single line end with it. Texts with other white space have words of their own, told by
    a blank in front.
    """

    _inside = " "
    _MARK = "\v"  # a token of its own between words that hold no white space
    _BEFORE_SPACE = re.compile(r"(?<!\s)(?=[ \t\n\r\v\f])")

    def __init__(self, tokenizer_json: str, remembered: int = REMEMBERED_WORDS) -> None:
        super().__init__(tokenizer_json, remembered)
        self.mark, = self.tokenizer.encode(self._MARK, add_special_tokens=False).ids
        self.line_end = np.array(self.tokenizer.encode("\n", add_special_tokens=False).ids, "<u4")
        from tokenizers.pre_tokenizers import ByteLevel
        cut = self.tokenizer.pre_tokenizer
        added = self.tokenizer.get_added_tokens_decoder().values()
        #: Whether a blank and letters always reach the tokenizer's model in one piece.
        self.whole = (self.tokenizer.normalizer is None and isinstance(cut, ByteLevel)
                      and not cut.add_prefix_space
                      and not any(self._letters(t.content.strip()) for t in added))
        spelt = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.blank = spelt(" ")[0][0]
        self.accented = {c: spelt(c)[0][0] for c in map(chr, range(128, 256))}
        size = self.tokenizer.get_vocab_size()
        self.id_bytes = [i.to_bytes(4, "little") for i in range(size)]

    def _coded(self, words: list[str]) -> Iterable[bytes]:
        if not self.whole:
            yield from self._cut(words)
            return
        # The model alone takes half the time of the tokenizer, which looks for pieces first.
        tokenize, blank, id_bytes = self.tokenizer.model.tokenize, self.blank, self.id_bytes
        whole = list(map(self._letters, words))
        others = self._cut([w for w, letters in zip(words, whole) if not letters])
        for word, letters in zip(words, whole):
            if letters:
                spelt = word if word.isascii() else "".join(
                    [self.accented.get(c, c) for c in word])
                yield b"".join([id_bytes[t.id] for t in tokenize(blank + spelt)])
            else:
                yield next(others)

    def _cut(self, words: list[str]) -> Iterator[bytes]:
        for i in range(0, len(words), WORDS_AT_ONCE):
            part = words[i:i + WORDS_AT_ONCE]
            if any(w[0] == " " for w in part):
                texts = [w[1:] if w[0] == " " else w if w[0] == "\n" else " " + w for w in part]
                for coded in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False):
                    yield np.array(coded.ids, "<u4").tobytes()
                continue
            text = self._MARK.join([w if w[0] == "\n" else " " + w for w in part])
            coded, = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
            ids = np.array(coded.ids, "<u4")
            ends = np.append(np.flatnonzero(ids == self.mark), len(ids))
            ids, since = ids.tobytes(), 0
            for end in (4 * ends).tolist():
                yield ids[since:end]
                since = end + 4

    @staticmethod
    def _letters(word: str) -> bool:
        """Whether the word has letters of Latin-1 only."""
        return word.isalpha() and (word.isascii() or max(word) <= "\xff")

    @staticmethod
    def _plain(word: str) -> bool:
        body = word[1:] if word[:1] == "\n" else word
        return body.split() == [body]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Per text its ids as little-endian unsigned 32-bit numbers."""
        split = [("\n" + t).replace("\n", " \n").split(" ")[1:] for t in texts]
        ids, new = self._look_up(split)
        if odd := {w for w in new if not (w.isalpha() or self._plain(w))}:
            split = [words if odd.isdisjoint(words)
                     else [" \n", *(self._inside + w for w in self._BEFORE_SPACE.split(t))]
                     for t, words in zip(texts, split)]
            ids, new = self._look_up(split)
        self._learn(ids, new)
        first = self.line_end.nbytes  # each text was given a line end to begin with
        return [coded[first:] for coded in self._joined(split, ids)]
