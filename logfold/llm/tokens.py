"""Token ids of whole texts, by a tokenizer file of the ``tokenizers``
library."""

from __future__ import annotations

import re
import sys
from array import array
from types import ModuleType

#: Appended to every document.
END_OF_DOCUMENT = 2

_REMEMBERED, _LONGEST_REMEMBERED = 500_000, 64
_SPACE_RUN = re.compile(r"\s\s")
_ONE_BREAK = re.compile(r"\S+\n\S+")
_WORD_GAP = re.compile(r"(?<=\S) (?=\S)")
#: ASCII marks and digits.
_MARKS = "".join(chr(c) for c in range(0x21, 0x7F) if not chr(c).isalpha())


class WordEncoder(dict):
    """Encodes texts word by word and remembers the ids of each word.

    The vocabularies used here never join characters across a single space
    between two visible characters, so a text's ids are those of its words,
    each but the first with its leading space. Words repeat far more often
    than texts. What is remembered is bounded: long words are not, and a full
    memory starts anew.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenize = self.tokenizer.model.tokenize
        self.marks: dict[str, bytes] = {}
        self.mark, self.letters, self.after_break = self._letters()
        self.plain = re.compile(f"[{''.join(map(chr, self.letters))}]+") if self.letters else re.compile("(?!)")
        self.line_break = self.ids("\n")
        ascii_letters = "".join(chr(c) for c in self.letters if c < 128)
        becomes = ascii_letters.translate(self.letters)
        #: Does to ASCII letters what ``letters`` does, only faster.
        self.spelled = str if becomes == ascii_letters else str.lower if becomes == ascii_letters.lower() else None

    def _pieces(self, text: str) -> list[str]:
        """What the tokenizer gives its model for a text."""
        if self.tokenizer.normalizer is not None:
            text = self.tokenizer.normalizer.normalize_str(text)
        if self.tokenizer.pre_tokenizer is None:
            return []
        return [piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def _letters(self) -> tuple[str, dict[int, str], bool]:
        """What the model is given for a word of Latin letters after a space:
        what stands in front of it, and what each letter becomes. Last, whether
        a word after a line break is given to it alone, with nothing in front."""
        mark = "".join(self._pieces(" a")).removesuffix("a")
        letters = {}
        for c in map(chr, range(0x250)):
            pieces = self._pieces(f" {c}") if c.isalpha() else []
            if len(pieces) == 1 and pieces[0].startswith(mark):
                letters[ord(c)] = pieces[0].removeprefix(mark)
        word = "".join(map(chr, letters))
        given = word.translate(letters)
        if self._pieces(f" {word}") != [mark + given]:
            return mark, {}, False
        return mark, letters, self._pieces(f"\n{word}") == [*self._pieces("\n"), given]

    @staticmethod
    def _bytes(numbers: list[int]) -> bytes:
        packed = array("I", numbers)
        if sys.byteorder == "big":
            packed.byteswap()
        return packed.tobytes()

    def ids(self, text: str) -> bytes:
        return self._bytes(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _plain_ids(self, mark: str, word: str) -> bytes:
        """Ids of a word of Latin letters. The steps before the model change
        nothing else, and take most of the time."""
        given = self.spelled(word) if self.spelled and word.isascii() else word.translate(self.letters)
        return self._bytes([t.id for t in self.tokenize(mark + given)])

    def _mark_ids(self, marks: str) -> bytes:
        """Ids of the marks after a word, which never join its letters."""
        if marks not in self.marks:
            if len(self.marks) >= _REMEMBERED // 10:
                self.marks.clear()
            self.marks[marks] = self.ids(marks)
        return self.marks[marks]

    def __missing__(self, word: str) -> bytes:
        if len(self) >= _REMEMBERED:
            self.clear()
        broken = word[:1] == "\n"
        letters = word.rstrip(_MARKS)
        if self.plain.fullmatch(letters, broken):
            if letters != word:
                ids = self[letters] + self._mark_ids(word[len(letters) :])
            elif not broken:
                ids = self._plain_ids(self.mark, word)
            elif self.after_break:
                ids = self.line_break + self._plain_ids("", word[1:])
            else:
                ids = self.ids(word)
        elif word[-1:] in (",", ".") and self.plain.fullmatch(word[-2:-1]):
            ids = self[word[:-1]] + self._mark_ids(word[-1])
        elif broken:
            ids = self.ids(word)
        elif _ONE_BREAK.fullmatch(word):
            # Nor does a single line break join what is before it. No word starts with one, so this key is free.
            before, after = word.split("\n")
            return self[before] + self[f"\n{after}"]  # such pairs seldom come again
        else:
            ids = self.ids(" " + word)
        if len(word) <= _LONGEST_REMEMBERED:
            self[word] = ids
        return ids

    def document(self, text: str | None) -> bytes:
        """Ids of a text and the end of the document, as little-endian
        unsigned 32-bit numbers. A null text counts as an empty one."""
        end = END_OF_DOCUMENT.to_bytes(4, "little")
        if not text:
            return end
        words = _WORD_GAP.split(text) if _SPACE_RUN.search(text) else text.split(" ")
        return b"".join([self.ids(words[0]), *map(self.__getitem__, words[1:]), end])


def word_encoder(path: str) -> WordEncoder:
    """This process's encoder for a tokenizer file. Python workers outlive
    their tasks but not the functions sent to them, so it is kept with the
    process's modules."""
    kept = sys.modules.setdefault("logfold_worker_memory", ModuleType("logfold_worker_memory"))
    if path not in vars(kept):
        vars(kept)[path] = WordEncoder(path)
    return vars(kept)[path]
