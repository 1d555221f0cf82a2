"""Token ids of whole texts, remembering the ids of words seen before."""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa

#: A piece ends where a space and then a character that isn't white space begin.
#: Vocabularies that split at white space never join ids across that point.
PIECE = re.compile(r"(?s).[^ ]*(?: (?=\s|\Z)[^ ]*)*")
#: Latin letters and then ASCII punctuation, which such vocabularies encode apart.
PLAIN = re.compile(r"([A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\xff]+)([!-&(-/:-@\[-`{-~]*)")


@lru_cache(maxsize=1)
def tokenizer(path: str):
    """The tokenizer of a vocabulary file, loaded once by each worker process."""
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


class Encoder:
    """Encodes texts with a vocabulary file of the tokenizers library.

    Words repeat, so each distinct word is encoded once and its ids are kept. Beyond
    ``most_words``, those that no later text had are forgotten. A plain word goes
    straight to the vocabulary's merges, anything else through the whole tokenizer.
    """

    def __init__(self, path: str, most_words: int = 500_000):
        self.tokenizer, self.most_words = tokenizer(path), most_words
        letters = [chr(i) for i in range(33, 256) if PLAIN.fullmatch("a" + chr(i)) or PLAIN.fullmatch(chr(i))]
        self.spelling = {ord(x): self.prepared(x) for x in letters}
        self.space = self.prepared(" a").removesuffix(self.prepared("a"))
        self.merge = self.tokenizer.model.tokenize
        self.line_feed = self.tokenizer.encode("\n", add_special_tokens=False).ids
        self.forget()

    def prepared(self, text: str) -> str:
        """``text`` as the vocabulary's merges see it: normalised and spelled in its alphabet."""
        normal = self.tokenizer.normalizer.normalize_str(text) if self.tokenizer.normalizer else text
        return "".join(x for x, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal))

    def forget(self) -> None:
        self.spaced: dict[str, int] = {}  # words that follow a space
        self.other: dict[str, int] = {}  # pieces as they are
        self.ids = np.zeros(1 << 20, np.uint32)
        self.begin = np.zeros(self.most_words + 2, np.int64)
        self.again = np.zeros(self.most_words + 2, bool)  # words that a later text had too
        self.endings: dict[str, list[int]] = {}  # punctuation after a word
        self.count = 0

    def make_room(self) -> None:
        """Keep only the words that a later text had, or none if those are most of them."""
        stay = np.flatnonzero(self.again[: self.count])
        words = [{x: i for x, i in known.items() if self.again[i]} for known in (self.spaced, self.other)]
        ids, sizes = self.joined(stay), self.begin[stay + 1] - self.begin[stay]
        place = (np.cumsum(self.again) - 1).tolist()
        self.forget()
        if len(stay) > self.most_words // 2:
            return
        self.spaced, self.other = ({x: place[i] for x, i in known.items()} for known in words)
        self.ids = np.concatenate([ids, np.zeros(1 << 20, np.uint32)])
        self.begin[1 : len(stay) + 1] = np.cumsum(sizes)
        self.count = len(stay)

    def joined(self, at: np.ndarray) -> np.ndarray:
        """The ids of the words kept at ``at``, one after the other."""
        begin = self.begin[at]
        sizes = self.begin[at + 1] - begin
        ends = np.cumsum(sizes)
        total = int(ends[-1]) if len(ends) else 0
        return self.ids[np.arange(total) + np.repeat(begin - ends + sizes, sizes)]

    def keep(self, known: dict[str, int], found: dict[str, list[int]]) -> None:
        """Store the ids of new pieces behind those known."""
        ids = np.fromiter(chain.from_iterable(found.values()), np.uint32)
        at, count = int(self.begin[self.count]), self.count + len(found)
        while at + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        while count >= len(self.begin):
            self.begin = np.concatenate([self.begin, np.zeros_like(self.begin)])
            self.again = np.concatenate([self.again, np.zeros_like(self.again)])
        self.ids[at : at + len(ids)] = ids
        self.begin[self.count + 1 : count + 1] = at + np.cumsum(np.fromiter(map(len, found.values()), np.int64, len(found)))
        known.update(zip(found, range(self.count, count)))
        self.count = count

    def plain(self, word: str, space: str) -> list[int] | None:
        """Ids of letters and then punctuation; None for anything else."""
        found = PLAIN.fullmatch(word)
        if not found:
            return None
        letters, marks = found.groups()
        if space == self.space and letters in self.spaced:
            at = self.spaced[letters]
            ids = self.ids[self.begin[at] : self.begin[at + 1]].tolist()
        else:
            ids = [x.id for x in self.merge(space + letters.translate(self.spelling))]
        return ids + self.marks(marks) if marks else ids

    def lines(self, word: str) -> list[int] | None:
        """Ids of plain words with single line feeds between them; None for anything else."""
        first, *rest = word.split("\n")
        ids = self.plain(first, self.space)
        for line in rest:
            more = self.plain(line, "") if ids is not None else None
            if more is None:
                return None
            ids = ids + self.line_feed + more
        return ids

    def learn_words(self, words: list[str]) -> bool:
        """Learn new words that follow a space; False if one is empty or begins with white space."""
        found = {}
        for word in set(words):
            ids = self.plain(word, self.space)
            if ids is None:
                if not word or word[0].isspace():
                    return False
                ids = self.lines(word)
            found[word] = self.tokenizer.encode(" " + word, add_special_tokens=False).ids if ids is None else ids
        self.keep(self.spaced, found)
        return True

    def marks(self, marks: str) -> list[int]:
        if marks not in self.endings:
            self.endings[marks] = [x.id for x in self.merge(marks.translate(self.spelling))]
        return self.endings[marks]

    def places_of_pieces(self, pieces: list[str]) -> np.ndarray:
        new = set(pieces).difference(self.other)
        self.keep(self.other, {x: self.tokenizer.encode(x, add_special_tokens=False).ids for x in new})
        return np.fromiter(map(self.other.__getitem__, pieces), np.int64, len(pieces))

    def places(self, text: str) -> np.ndarray:
        """Where the ids of the text's pieces are kept, in order."""
        first, *rest = text.split(" ")
        at = np.fromiter(map(self.spaced.get, rest, repeat(-1)), np.int64, len(rest))
        new = np.flatnonzero(at < 0)
        if len(new):
            words = [rest[i] for i in new.tolist()]
            if not self.learn_words(words):
                return self.places_of_pieces(PIECE.findall(text))
            at[new] = np.fromiter(map(self.spaced.__getitem__, words), np.int64, len(words))
        return np.concatenate([self.places_of_pieces([first]), at])

    def encode(self, text: str | None, end_id: int) -> np.ndarray:
        """Ids of one text (null: empty) and then ``end_id``, as unsigned 32-bit integers."""
        if self.count > self.most_words:
            self.make_room()
        known = self.count
        at = self.places(text) if text else np.zeros(0, np.int64)
        self.again[at[at < known]] = True
        return np.append(self.joined(at), np.uint32(end_id))


#: Kinds of bytes. Vocabularies that split at white space encode runs of letters, marks and digits apart from each other.
SPACE, LETTER, MARK, DIGIT, OTHER, BREAK, UNSURE = range(7)


def kinds_of_bytes(special: str) -> np.ndarray:
    """The kind of each byte of UTF-8; around the characters of ``special`` words nothing is cut."""
    kinds = np.full(256, OTHER, np.uint8)
    kinds[:33] = kinds[127] = UNSURE
    kinds[[0xC2, 0xE1, 0xE2, 0xE3]] = UNSURE  # white space beyond ASCII begins with these
    kinds[33:127] = [LETTER if chr(i).isalpha() else DIGIT if chr(i).isdigit() else MARK for i in range(33, 127)]
    kinds[ord("'")] = OTHER
    kinds[[ord(x) for x in special if x.isascii() and not x.isalpha()]] = UNSURE
    kinds[ord(" ")], kinds[[9, 10, 13]] = SPACE, BREAK
    return kinds


class ColumnEncoder:
    """Encodes columns of texts with a vocabulary file of the tokenizers library.

    Texts are cut into words, punctuation and white space where the vocabulary never
    joins ids, for many texts at once. Each distinct piece is encoded once and its ids
    are kept, until there are more than ``most_pieces``. ``group_bytes`` of text are
    worked on at a time, or one longer text.
    """

    def __init__(self, path: str, most_pieces: int = 500_000, group_bytes: int = 8 << 20):
        words = Encoder(path, 0)
        self.tokenizer, self.merge, self.most_pieces, self.group_bytes = words.tokenizer, words.merge, most_pieces, group_bytes
        self.spelling = words.spelling | {ord(" "): words.space}
        self.kinds = kinds_of_bytes("".join(x.content for x in self.tokenizer.get_added_tokens_decoder().values()))
        self.merged: dict[str, bytes] = {}  # ids of words and punctuation, as the merges see them
        self.whole: dict[str, bytes] = {}  # ids of all other pieces

    def kinds_in(self, data: np.ndarray) -> np.ndarray:
        kinds = self.kinds[data]
        latin = np.flatnonzero(data[:-1] == 0xC3)  # U+00C0 to U+00FF: letters but for the signs of times and division
        latin = latin[(data[latin + 1] != 0x97) & (data[latin + 1] != 0xB7)]
        kinds[latin] = kinds[latin + 1] = LETTER
        return kinds

    def cuts(self, data: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Where pieces begin; ``ends`` are the ends of the texts, none of them empty."""
        kind = self.kinds_in(data)
        blank, run = (kind == SPACE) | (kind == BREAK), (kind >= LETTER) & (kind <= DIGIT)
        solid = (kind >= LETTER) & (kind <= OTHER)
        before_solid = np.append(solid[1:], False)
        before_solid[ends - 1] = False
        cut = blank & before_solid  # the last white space before a word
        cut[1:] |= run[:-1] & (blank[1:] | (run[1:] & (kind[1:] != kind[:-1])))
        cut[1:] |= (kind[:-1] == BREAK) & solid[1:]
        cut[0] = True
        cut[ends[:-1]] = True
        return np.flatnonzero(cut)

    def learn(self, pieces: pa.Array) -> list[bytes]:
        """The ids of distinct pieces, each as the bytes of unsigned 32-bit integers."""
        if len(self.merged) + len(self.whole) > self.most_pieces:
            self.merged, self.whole = {}, {}
        begin = np.frombuffer(pieces.buffers()[1], np.int32, len(pieces) + 1)
        kind = np.maximum.reduceat(self.kinds_in(np.frombuffer(pieces.buffers()[2], np.uint8, begin[-1])), begin[:-1])
        direct = (kind == LETTER) | (kind == MARK)
        spelled = "\n".join(pieces.filter(pa.array(direct)).to_pylist()).translate(self.spelling).split("\n") if direct.any() else []
        for piece in spelled:
            if piece not in self.merged:
                self.merged[piece] = array("I", [x.id for x in self.merge(piece)]).tobytes()
        found = np.empty(len(pieces), object)
        found[direct] = [self.merged[x] for x in spelled]
        found[~direct] = [self.learn_whole(x) for x in pieces.filter(pa.array(~direct)).to_pylist()]
        return found.tolist()

    def learn_whole(self, piece: str) -> bytes:
        """The ids of any piece; long ones, such as lines without spaces, seldom come again and aren't kept."""
        ids = self.whole.get(piece)
        if ids is None:
            ids = array("I", self.tokenizer.encode(piece, add_special_tokens=False).ids).tobytes()
            if len(piece) <= 100:
                self.whole[piece] = ids
        return ids

    def encode_group(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of non-empty texts one after the other, and where each text's ids end."""
        cuts = self.cuts(data, ends)
        offsets = np.append(cuts, len(data)).astype(np.int32)
        pieces = pa.StringArray.from_buffers(len(cuts), pa.py_buffer(offsets), pa.py_buffer(data)).dictionary_encode()
        at, found = pieces.indices.to_numpy(), self.learn(pieces.dictionary)
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        begin = np.cumsum(sizes) - sizes
        each = sizes[at]
        total = np.cumsum(each)
        ids = np.frombuffer(b"".join(found), np.uint32)[np.arange(total[-1]) + np.repeat(begin[at] - total + each, each)]
        return ids, total[np.searchsorted(cuts, ends) - 1]

    def encode(self, texts: pa.Array, end_id: int) -> Iterator[np.ndarray]:
        """For each text (null: empty) its ids and then ``end_id``, as unsigned 32-bit integers."""
        texts = pa.concat_arrays([texts.cast(pa.large_string()).fill_null("")])
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + self.group_bytes, "right")) - 1)
            part = offsets[first : last + 1] - offsets[first]
            ids, ends = np.zeros(0, np.uint32), np.zeros(last - first, np.int64)
            if part[-1]:
                filled = np.diff(part) > 0
                data = np.frombuffer(texts.buffers()[2], np.uint8, part[-1], offsets[first])
                ids, found = self.encode_group(data, part[1:][filled])
                ends = np.append(0, found)[np.cumsum(filled)]
            begin = 0
            for end in ends.tolist():
                yield np.append(ids[begin:end], np.uint32(end_id))
                begin = end
            first = last
