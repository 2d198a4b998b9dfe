"""Byte-pair encoding and decoding of whole corpora with the files of the tokenizers library.

Two neighbouring bytes that no vocabulary token holds side by side mark a forced boundary: no
merge can ever cross it. Texts are cut at all such places at once, the fragments are encoded
independently of each other, and their ids are put in a row.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

#: Characters whose class and lower case every Unicode version and library agrees on.
_COMMON = [chr(i) for i in (*range(0x02, 0x250), *range(0x2010, 0x2028))]
_OTHER = re.compile(f"[^{re.escape(''.join(_COMMON))}]")
#: How byte-level tokenisers split a text into words.
BYTE_LEVEL_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Stand for the end of a word and for a forced boundary; texts that hold either go another way.
_END, _CUT = "\0", "\1"


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary: itself
    where it is printable, else the next free one from U+0100 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    free = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(free)) for b in range(256)]


def vocabulary(spec: dict) -> dict[bytes, int]:
    """Ids of the model's tokens by their bytes; a word's end is one more byte."""
    of = {symbol: byte for byte, symbol in enumerate(byte_symbols())}
    special, end = {t["content"] for t in spec["added_tokens"]}, spec["model"]["end_of_word_suffix"]
    out = {}
    for token, i in spec["model"]["vocab"].items():
        if token not in special:
            last = bool(end) and token.endswith(end)
            bare = token[:-len(end)] if last else token
            out[bytes(map(of.__getitem__, bare)) + _END.encode() * last] = i
    return out


class WordEndEncoder:
    """Encodes texts as a tokenizer whose vocabulary marks the ends of words.

    ``spec`` is the text of its JSON file: lower-casing, white space dropped, byte-level BPE.
    No special tokens are added; those written in a text keep their ids.
    """

    def __init__(self, spec: str):
        parts = json.loads(spec)
        self._tokenizer = Tokenizer.from_str(spec)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._special = re.compile("|".join(re.escape(t["content"]) for t in parts["added_tokens"]) or r"(?!)")
        ranks = vocabulary(parts)
        self.together = np.zeros((256, 256), bool)
        for token in ranks:
            pairs = np.frombuffer(token, np.uint8)
            self.together[pairs[:-1], pairs[1:]] = True
        self._bpe = tiktoken.Encoding("fragments", pat_str=f"[^{_CUT}]+", mergeable_ranks=ranks, special_tokens={})
        pattern = next(p["pattern"]["Regex"] for p in parts["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        for name, kind in ((r"\p{L}", "L"), (r"\p{N}", "N")):  # spelt out for the common characters
            pattern = pattern.replace(name, "".join(re.escape(c) for c in _COMMON if unicodedata.category(c)[0] == kind))
        space = "\t-\r \x85\xa0"
        self._words = re.compile(pattern.replace("[[", "[").replace("]]", "]").replace(r"\s", space))

    def cut(self, words: str) -> str:
        """``words`` with a mark at every forced boundary, which every end of a word is too."""
        raw = np.frombuffer(words.encode(), np.uint8)
        inside = self.together[raw[:-1], raw[1:]] | (raw[1:] & 0xC0 == 0x80)
        return np.insert(raw, np.flatnonzero(~inside) + 1, ord(_CUT)).tobytes().decode()

    def __call__(self, text: str) -> np.ndarray:
        if _OTHER.search(text) or self._special.search(text):
            return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
        if not text.isascii():
            text = unicodedata.normalize("NFC", text)
        words = self._words.findall(text.lower())
        return self._bpe.encode_to_numpy(self.cut(_END.join([*words, ""])), disallowed_special=())


class Decoder:
    """Decodes ids as the tokenizer's own ``decode`` does, special tokens included."""

    def __init__(self, spec: str):
        self._tokenizer = Tokenizer.from_str(spec)
        vocab = self._tokenizer.get_vocab()
        self._tokens = np.full(max(vocab.values()) + 1, "", object)
        self._tokens[list(vocab.values())] = list(vocab)
        self._joined = json.loads(spec)["decoder"] is None

    def __call__(self, ids: np.ndarray) -> str:
        if self._joined:  # without a decoder of its own, the tokens are joined by spaces
            return " ".join(self._tokens[ids].tolist())
        return self._tokenizer.decode(ids.tolist(), skip_special_tokens=False)


def byte_level_encoding(spec: str) -> tiktoken.Encoding:
    """The byte-level tokenizer of a JSON file's text, for encoding long texts fast; special
    tokens written in a text keep their ids."""
    parts = json.loads(spec)
    return tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_WORDS, mergeable_ranks=vocabulary(parts),
                             special_tokens={t["content"]: t["id"] for t in parts["added_tokens"]})


def read_spec(path: str) -> str:
    """The tokenizer file's text (a few MB), read where the job starts and sent to the tasks."""
    return Path(path).read_text(encoding="utf-8")


def encode_decode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id``, ``ids`` (array of int) and ``decoded`` (the text that the ids decode to) of
    every row of ``docs``.

    A null text reads as empty and has no ids. Repeated rows give repeated results; other
    columns are not read. ``tokenizer`` is the path of a tokenizers JSON file.
    """
    spec = docs.sparkSession.sparkContext.broadcast(read_spec(tokenizer))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, decode = WordEndEncoder(spec.value), Decoder(spec.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 100):
                rows = batch.slice(start, 100)
                ids = [encode(text or "") for text in rows.column("text").to_pylist()]
                ends = pa.array(np.cumsum([0, *map(len, ids)]), pa.int32())
                yield pa.RecordBatch.from_arrays([
                    rows.column("doc_id"),
                    pa.ListArray.from_arrays(ends, pa.array(np.concatenate(ids).astype(np.int32))),
                    pa.array(map(decode, ids), pa.string()),
                ], ["doc_id", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>, decoded string")
