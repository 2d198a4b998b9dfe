"""Encoding and decoding whole corpora with the byte-pair models of the sentencepiece library.

Merging pairs step by step is not needed to know what it leads to. Every prefix of a word has
one last token: the vocabulary token ending there that merging leaves beside the last token of
the prefix before it. An automaton finds the tokens that end at each place, a test that undoes
merges tells which of them can stand beside which, and once the table of last tokens is full,
the ids are read off backwards.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cached_property
from math import inf
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

#: Stands for a space in pieces and normalised texts.
SPACE = "▁"
#: Letters that common words are made of.
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
#: Words whose ids a Python worker remembers (some 100 MB), and pairs of pieces that it has tested.
REMEMBERED = 500_000


class Merges:
    """The merges of a model: which pieces can stand side by side when no merge is left to do.

    ``rank`` gives a piece's place in the order of merges, ``half`` the length of the left one of
    the two pieces that its last merge joins. Characters have neither.
    """

    def __init__(self, pieces: list[str], scores: list[float]):
        known = set(pieces)
        order = sorted((-score, i) for i, score in enumerate(scores) if len(pieces[i]) > 1)
        self.rank = {pieces[i]: n for n, (_, i) in enumerate(order)}
        self.half: dict[str, int] = {}
        for piece, rank in self.rank.items():
            for at in range(1, len(piece)):
                left, right = piece[:at], piece[at:]
                if all(len(p) == 1 and p in known or p in self.half for p in (left, right)) \
                        and self.compatible(left, right, rank):
                    self.half[piece] = at
                    break

    def compatible(self, left: str, right: str, bar: float = inf) -> bool:
        """Whether merging leaves ``left`` and ``right`` apart, up to the merge of rank ``bar``.

        Merges are undone from the last one on. If the pieces that then meet at the border would
        have been merged before the one just undone, the two could not have come about. Of equal
        merges the leftmost comes first.
        """
        rank = self.rank
        while True:
            if rank.get(left + right, inf) < bar:
                return False
            last_left, last_right = rank.get(left, -1), rank.get(right, -1)
            if last_left > last_right:
                bar, left = last_left, left[self.half[left]:]
            elif last_right >= 0:
                bar, right = last_right + 1, right[:self.half[right]]
            else:
                return True


class PieceModel:
    """What tasks need to know of a model: its file's bytes and the merges found from it."""

    def __init__(self, serialized: bytes):
        self.serialized = serialized
        library = SentencePieceProcessor(model_proto=serialized)
        every = list(range(library.get_piece_size()))
        self.bytes = {library.id_to_piece(i): i for i in every if library.is_byte(i)}
        self.marks = [i for i in every if library.is_control(i)]
        self.unknown, self.begin, self.end = library.unk_id(), library.bos_id(), library.eos_id()
        plain = [i for i in every if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i)
                                          or library.is_unused(i))]
        self.ids = {library.id_to_piece(i): i for i in plain}
        spaces = [p for p in self.ids if len(p) > 1 and not p.strip(SPACE)]
        others = [p for p in self.ids if len(p) > 1 and p.strip(SPACE)]
        score = {p: library.get_score(self.ids[p]) for p in self.ids}
        if any(SPACE in p[1:] for p in others) or len(self.bytes) != 256 or SPACE not in self.ids or (
                spaces and max(map(score.get, spaces)) >= min(map(score.get, others), default=inf)):
            raise ValueError("only models with byte fallback whose pieces begin at most one word are supported")
        self.spaces = {len(p) for p in spaces}
        words = [p for p in self.ids if p not in set(spaces)]
        self.merges = Merges(words, [score[p] for p in words])

    @cached_property
    def encoder(self) -> PieceEncoder:
        """One encoder for all tasks that a worker runs, so that its memory of words lasts."""
        return PieceEncoder(self)


class _Apart(dict):
    """Whether merging leaves two pieces apart, remembered by pair; next to a character without
    a piece, and at the begin of a word, any piece can stand."""

    def __init__(self, merges: Merges):
        super().__init__()
        self._merges = merges

    def __missing__(self, pair: tuple[str | None, str]) -> bool:
        self[pair] = apart = not pair[0] or self._merges.compatible(*pair)
        return apart


class PieceEncoder(dict):
    """Ids of texts, as little-endian unsigned 32-bit integers in a row.

    The mapping itself remembers the words met before. No piece spans two words, so each word is
    encoded by itself. Where the model has no piece with a certain sign after a letter, a word
    ends before that sign too, and lines end words unless some piece holds a line break.
    """

    def __init__(self, model: PieceModel):
        super().__init__()
        self._model, self._apart = model, _Apart(model.merges)
        self._normalize = SentencePieceProcessor(model_proto=model.serialized).normalize
        self._code = {p: np.uint32(i).tobytes() for p, i in model.ids.items()}
        self._byte = [np.uint32(model.bytes[f"<0x{b:02X}>"]).tobytes() for b in range(256)]
        self._begin, self._end = (np.uint32(i).tobytes() for i in (model.begin, model.end))
        ends_at = ahocorasick.Automaton()
        for piece in model.ids:
            if piece in model.merges.half or len(piece) == 1:
                ends_at.add_word(piece, piece)
        ends_at.make_automaton()
        self._ends_at = ends_at.iter
        line = "" if any("\n" in piece for piece in model.ids if len(piece) > 1) else "\n"
        self._words = re.compile(f"{SPACE}*[^{SPACE}{line}]+|{SPACE}+|\n").findall
        self._cuts = self._forced_cuts(model.ids)

    @staticmethod
    def _forced_cuts(pieces: dict[str, int]) -> re.Pattern:
        """Finds the places between a letter and a sign that no piece holds side by side."""
        letter = re.compile(f"[{LETTERS}](.)", re.DOTALL)
        met = {sign for piece in pieces for sign in letter.findall(piece)}
        signs = "".join(re.escape(c) for c in pieces if len(c) == 1 and not c.isalnum() and c not in met)
        return re.compile(f"(?<=[{LETTERS}])(?=[{signs}])" if signs else "(?!)")

    def __call__(self, text: str) -> bytes:
        """Ids of the whole text, with those that mark its begin and end."""
        for memory in (self, self._apart):
            if len(memory) > REMEMBERED:
                memory.clear()
        return b"".join([self._begin, *map(self.__getitem__, self._words(self._normalize(text))), self._end])

    def __missing__(self, word: str) -> bytes:
        parts = self._cuts.split(word)
        code = self._encode(word) if len(parts) == 1 else b"".join(map(self.__getitem__, parts))
        if len(word) <= 100:
            self[word] = code
        return code

    def _encode(self, word: str) -> bytes:
        bare = word.lstrip(SPACE)
        spaces = len(word) - len(bare)
        tokens = self._tokens(SPACE + bare if spaces else bare) if bare else [SPACE]
        if spaces > 1:  # spaces merge last, and what the word has taken is no longer among them
            tokens[:1] = self._runs(spaces) if tokens[0] == SPACE else [*self._runs(spaces - 1), tokens[0]]
        try:
            return b"".join(map(self._code.__getitem__, tokens))
        except KeyError:  # characters without a piece become bytes
            return b"".join(self._code.get(t) or b"".join(map(self._byte.__getitem__, t.encode())) for t in tokens)

    def _runs(self, n: int) -> list[str]:
        """The pieces of a run of spaces, the leftmost pair merging first."""
        longest = max(self._model.spaces, default=1)
        whole = max(0, n // longest - 1)
        lengths = [1] * (n - whole * longest)
        while True:
            at = next((i for i in range(len(lengths) - 1) if lengths[i] + lengths[i + 1] in self._model.spaces), None)
            if at is None:
                return [SPACE * k for k in [longest] * whole + lengths]
            lengths[at:at + 2] = [lengths[at] + lengths[at + 1]]

    def _tokens(self, word: str) -> list[str]:
        apart = self._apart
        # the last token of the prefix that ends at each character; one more entry for the begin
        last: list[str | None] = [None] * (len(word) + 1)
        for end, piece in self._ends_at(word):
            if last[end] is None and apart[last[end - len(piece)], piece]:
                last[end] = piece
        tokens, end = [], len(word)
        while end:
            token = last[end - 1] or word[end - 1]
            tokens.append(token)
            end -= len(token)
        tokens.reverse()
        return tokens


class PieceDecoder:
    """Texts of ids: pieces in a row with their spaces, bytes put together to characters."""

    def __init__(self, model: PieceModel):
        self._surface = np.full(max([*model.ids.values(), *model.bytes.values(), *model.marks, model.unknown]) + 1,
                                "", object)
        for piece, i in model.ids.items():
            self._surface[i] = piece.replace(SPACE, " ")
        for b in range(256):  # bytes beyond ASCII stay apart from characters until all are in a row
            self._surface[model.bytes[f"<0x{b:02X}>"]] = chr(b) if b < 128 else chr(0xDC00 + b)
        self._surface[model.unknown] = " ⁇ "

    def __call__(self, ids: np.ndarray) -> str:
        text = "".join(self._surface[ids].tolist())
        return text.encode("utf-8", "surrogateescape").decode("utf-8", "replace").removeprefix(" ")


def encode_decode(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id``, ``ids`` (little-endian unsigned 32-bit integers in a row, those of begin and end
    included) and ``decoded`` (the text that the ids decode to) of every row of ``docs``.

    A null text reads as empty and has only the two marks. Repeated rows give repeated results;
    other columns are not read. ``model_file`` is the path of a byte-pair model with byte
    fallback; it is read where the job starts and sent to the tasks (a few MB).
    """
    shared = docs.sparkSession.sparkContext.broadcast(PieceModel(Path(model_file).read_bytes()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, decode = shared.value.encoder, PieceDecoder(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 100):
                rows = batch.slice(start, 100)
                ids = [encode(text or "") for text in rows.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([
                    rows.column("doc_id"), pa.array(ids, pa.binary()),
                    pa.array([decode(np.frombuffer(i, "<u4")) for i in ids], pa.string()),
                ], ["doc_id", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids binary, decoded string")
