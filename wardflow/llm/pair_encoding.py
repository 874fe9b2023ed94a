"""Byte-pair encoding of whole texts by dynamic programming, and its way back.

Byte-pair encoding merges the neighbours with the lowest rank until none are
left to merge.  Any first part of a finished encoding is itself the encoding of
its text, so every prefix of a word has exactly one last token.  An automaton
lists the tokens that end at each letter; the right one is that which no merge
would have joined with the last token before it.  Following the last tokens
back from the end of the word gives its ids, without merging anything.
"""

from __future__ import annotations

import functools
import json
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from wardflow.llm.shingles import WHITE_SPACE, text_blocks
from wardflow.llm.word_memory import WordMemory

# Pieces of words and pairs of tokens that a task remembers.
REMEMBERED_PIECES = 200_000
REMEMBERED_PAIRS = 1 << 17
# Rows whose tokens are spelled out at once.
DECODED_ROWS = 128
# Added to the last letter of a word, which has tokens of its own. Letters stand for bytes and lie below this.
_LAST = 0x1000
_NEVER = 1 << 40


class PairVocabulary:
    """Tokens, their merges, and the encoding of single words."""

    def __init__(self, model: dict) -> None:
        self.suffix = model.get("end_of_word_suffix") or ""
        if model.get("continuing_subword_prefix") or model.get("dropout") or model.get("ignore_merges"):
            raise ValueError("prefixes of continued words, dropout and ignored merges are not supported")
        vocabulary = model["vocab"]
        size = max(vocabulary.values()) + 1
        # How each token came about; single letters came first.
        self.rank, self.left, self.right = [-1] * size, [-1] * size, [-1] * size
        self.merges: dict[tuple[int, int], int] = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            a, b, whole = vocabulary[left], vocabulary[right], vocabulary[left + right]
            if self.rank[whole] >= 0:
                raise ValueError(f"two merges make the token {left + right!r}")
            self.merges[a, b] = rank
            self.rank[whole], self.left[whole], self.right[whole] = rank, a, b
        self.lengths = [0] * size
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token, i in vocabulary.items():
            letters = self.letters(token.removesuffix(self.suffix), token.endswith(self.suffix))
            # Letters that no merge joins cannot become a token.
            if letters and (len(letters) == 1 or self.rank[i] >= 0):
                self.lengths[i] = len(letters)
                self.automaton.add_word(letters, i)
        self.automaton.make_automaton()
        self.stays_apart = functools.lru_cache(REMEMBERED_PAIRS)(self._stays_apart)

    def letters(self, word: str, ends: bool = True) -> str:
        return word[:-1] + chr(ord(word[-1]) + _LAST) if word and ends and self.suffix else word

    def _stays_apart(self, a: int, b: int) -> bool:
        """Whether ``a`` and ``b`` stand side by side in the encoding of their joined text.

        Takes the two apart from their latest merge backwards.  If at any time
        what then met at their border had a merge that came before the next
        merge on either side, it would have joined them.
        """
        next_left = next_right = _NEVER
        while True:
            joined = self.merges.get((a, b), _NEVER)
            # Of equal merges the one further left comes first.
            if joined < next_left and joined <= next_right and joined != _NEVER:
                return False
            if self.rank[a] < 0 and self.rank[b] < 0:
                return True
            if self.rank[a] > self.rank[b]:
                next_left, a = self.rank[a], self.right[a]
            else:
                next_right, b = self.rank[b], self.left[b]

    def encode(self, word: str) -> list[int]:
        """Token ids of one word, given as letters that stand for its bytes."""
        word = self.letters(word)
        last = [-1] * (len(word) + 1)
        lengths, stays_apart = self.lengths, self.stays_apart
        for end, token in self.automaton.iter(word):
            if last[end + 1] < 0:
                start = end + 1 - lengths[token]
                if not start or (last[start] >= 0 and stays_apart(last[start], token)):
                    last[end + 1] = token
        ids, at = [], len(word)
        while at:
            if last[at] < 0:
                raise ValueError(f"no token for the letter {word[at - 1]!r}")
            ids.append(last[at])
            at -= lengths[last[at]]
        return ids[::-1]


class PairEncoder:
    """Ids of whole texts under a tokenizer file, equal to those of the ``tokenizers`` library.

    The file's own rules normalize texts and cut them into pieces; none of
    them may reach across ASCII white space.
    """

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        rules = Tokenizer.from_file(path)
        self.normalize = rules.normalizer.normalize_str if rules.normalizer else str
        self.cut = rules.pre_tokenizer.pre_tokenize_str
        self.vocabulary = PairVocabulary(spec["model"])
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] or t["normalized"] for t in spec["added_tokens"]):
            raise ValueError("added tokens must be matched as they stand")
        longest_first = sorted(self.added, key=len, reverse=True)
        self.split_added = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")").split if self.added else None
        self.pieces: dict[str, list[int]] = {}
        self.memory = WordMemory(self._encode_words)

    def _piece(self, piece: str) -> list[int]:
        ids = self.pieces.get(piece)
        if ids is None:
            if len(self.pieces) >= REMEMBERED_PIECES:
                self.pieces.clear()
            ids = self.pieces[piece] = self.vocabulary.encode(piece)
        return ids

    def _alone(self, word: str) -> list[int]:
        ids: list[int] = []
        for part in self.split_added(word) if self.split_added else [word]:
            if part in self.added:
                ids.append(self.added[part])
            else:
                for piece, _ in self.cut(self.normalize(part)):
                    ids += self._piece(piece)
        return ids

    def _encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        texts = [w.decode() for w in words]
        found: list[list[int]] = [[] for _ in texts]
        plain = []
        for i, text in enumerate(texts):
            # Words that hold white space of other scripts or added tokens do not stay in one part.
            if text.split() == [text] and not any(t in text for t in self.added):
                plain.append(i)
            else:
                found[i] = self._alone(text)
        joined = self.normalize(" ".join([texts[i] for i in plain]))
        at, ends = 0, np.cumsum([len(w) + 1 for w in joined.split(" ")])
        for piece, (start, _) in self.cut(joined):
            while start >= ends[at]:
                at += 1
            found[plain[at]] += self._piece(piece)
        sizes = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
        return sizes, np.fromiter((i for ids in found for i in ids), dtype=np.int32, count=int(sizes.sum()))

    def encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """Arrays of id lists for runs of ``texts``; a null text has no ids."""
        for _, _, starts, data in text_blocks(texts):
            inside = np.concatenate([[False], ~WHITE_SPACE[data], [False]])
            cut = np.zeros(len(data) + 1, dtype=bool)
            cut[starts] = True
            begin = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
            end = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
            sizes, ids = self.memory.look_up(data, begin, end)
            before = np.concatenate([[0], np.cumsum(sizes)])[np.searchsorted(begin, starts)]
            yield pa.ListArray.from_arrays(pa.array(before, pa.int32()), pa.array(ids, pa.int32()))


@functools.lru_cache(1)
def _encoder(path: str) -> PairEncoder:
    return PairEncoder(path)


def encode_texts(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``ids``, the token ids of each whole text without special tokens around it.

    ``tokenizer`` is a byte-pair tokenizer's JSON file that every executor can
    read.  Added tokens that stand in a text get their own ids.  Null and
    empty texts have an empty array; other columns are left out.
    """
    def encoded(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            at = 0
            for ids in _encoder(tokenizer).encode(part.column(1)):
                yield pa.RecordBatch.from_arrays([part.column(0).slice(at, len(ids)), ids], names=[id_col, "ids"])
                at += len(ids)

    rows = docs.select(F.col(id_col), F.col(text_col).cast("string"))
    return rows.mapInArrow(encoded, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, ids array<int>")


def decode_ids(encoded: DataFrame, tokenizer: str, ids_col: str = "ids") -> DataFrame:
    """Add ``decoded``, the text that the ids stand for: tokens joined as the tokenizer's file says.

    A file without a decoder joins tokens with a space.  Unknown and null ids
    are left out; a null array gives an empty text.  An earlier column ``decoded`` is replaced.
    """
    encoded = encoded.drop("decoded")
    schema = T.StructType([*encoded.schema, T.StructField("decoded", T.StringType())])

    def decoded(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules = Tokenizer.from_file(tokenizer)
        names: list[str | None] = [None] * (max(rules.get_vocab().values()) + 1)
        for token, i in rules.get_vocab().items():
            names[i] = token
        tokens = pa.array(names, pa.large_string())
        for whole in parts:
            for at in range(0, len(whole), DECODED_ROWS):
                part = whole.slice(at, DECODED_ROWS)
                lists = part.column(ids_col)
                ids = lists.flatten()
                known = pc.fill_null(pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(names))), False)
                words = tokens.take(pc.if_else(known, ids, None))
                ends = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy(False))])
                kept = np.concatenate([[0], np.cumsum(words.is_valid().to_numpy(False))])[ends]
                words = pa.LargeListArray.from_arrays(pa.array(kept, pa.int64()), words.drop_null())
                texts = (pa.array([rules.decoder.decode(w) for w in words.to_pylist()], pa.string()) if rules.decoder
                         else pc.binary_join(words, pa.scalar(" ", pa.large_string())).cast(pa.string()))
                yield pa.RecordBatch.from_arrays([*part.columns, texts], names=[*part.schema.names, "decoded"])

    return encoded.mapInArrow(decoded, schema)
