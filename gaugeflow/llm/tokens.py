"""Token counts of whole texts under a byte-pair vocabulary, by merging many words at once.

A text is cut into pieces that no merge can cross: runs of white space with
the word after them, and line ends.  Pieces not met before are laid end to end
in flat arrays, and each pass merges in every piece its pair of lowest rank
(leftmost on ties) at the same time, until no piece has a pair left.  The
symbols that survive are the tokens.

A very long piece, such as a text without blanks, would take a pass for every
merge.  In such a piece, each pass merges a rank at all its places and looks
again only at the pairs beside them.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NONE = np.int64(2**62)
#: Letters from which on a piece counts as very long.
LONG = 3000


class PairMerger:
    """The merge table of a sentencepiece BPE model and the symbol counts it gives.

    ``remembered`` bounds the number of words whose counts are kept.
    """

    def __init__(self, model_file: str, remembered: int = 800_000):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) for i in range(size)]
        pieces = {model.id_to_piece(i): model.get_score(i) for i in range(size) if not special[i]}
        probe = "".join(model.encode("A  a ", out_type=str)).replace("▁", " ")
        if probe.removeprefix(" ") != "A  a ":
            raise ValueError(f"{model_file} rewrites its input; only models that keep texts as they are can be counted")
        #: What the model puts before every text that isn't empty.
        self.prefix = probe.removesuffix("A  a ")
        letters = sorted(set("".join(pieces)))
        symbols = {s: i for i, s in enumerate(dict.fromkeys([*letters, *pieces]))}
        self.symbols, self.remembered, self.known = len(symbols) + 1, remembered, {}
        self.letter = np.full(0x110000, len(symbols), np.int64)
        self.letter[[ord(x) for x in letters]] = range(len(letters))
        self.listed = np.array([s in pieces for s in symbols] + [False])
        order = {score: rank for rank, score in enumerate(sorted(set(pieces.values()), reverse=True))}
        pairs = sorted((symbols[p[:k]] * self.symbols + symbols[p[k:]], order[score], symbols[p])
                       for p, score in pieces.items() for k in range(1, len(p)) if p[:k] in symbols and p[k:] in symbols)
        self.keys, self.ranks, self.merged = (np.array(x, np.int64) for x in zip(*pairs))
        beside = {x + y for p in pieces for x, y in zip(p, p[1:])}
        if any(x != "▁" and y == "▁" or "\n" in x + y for x, y in beside):
            raise ValueError(f"{model_file} has pieces that go on after a space or a line end")

    def rank(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged symbol of each pair; ``NONE`` where the vocabulary has no such piece."""
        key = left * self.symbols + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        found = self.keys[at] == key
        return np.where(found, self.ranks[at], NONE), self.merged[at]

    def letters(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The symbol of each letter, and how many tokens it takes beyond one, as letters outside the vocabulary take one for each byte."""
        code = np.frombuffer(text.replace(" ", "▁").encode("utf-32-le", "surrogatepass"), np.uint32)
        symbol = self.letter[code]
        return symbol, ~self.listed[symbol] * ((code > 0x7F) * 1 + (code > 0x7FF) + (code > 0xFFFF))

    def count_long(self, text: str) -> int:
        """The number of symbols that are left of one very long word."""
        symbol, extra = self.letters(text)
        size = len(symbol)
        after, before = np.arange(1, size + 1), np.arange(-1, size - 1)
        rank, merged = np.full(size, NONE), np.zeros(size, np.int64)
        places, order = defaultdict(list), []

        def look(at: np.ndarray) -> None:
            """Rank the pairs that begin at these places and note where each rank is found."""
            at = at[after[at] < size]
            rank[at], merged[at] = self.rank(symbol[at], symbol[after[at]])
            at = at[rank[at] != NONE]
            at = at[np.argsort(rank[at], kind="stable")]
            ranks, starts = np.unique(rank[at], return_index=True)
            for r, found in zip(ranks.tolist(), np.split(at, starts[1:])):
                if r not in places:
                    heappush(order, r)
                places[r].append(found)

        look(np.arange(size))
        left = size
        while order:
            lowest = heappop(order)
            at = np.unique(np.concatenate(places.pop(lowest)))
            at = at[rank[at] == lowest]
            # of pairs that overlap in a row, every second one stays
            place = np.arange(len(at))
            first = np.maximum.accumulate(np.where(np.r_[False, after[at[:-1]] == at[1:]], 0, place)) if len(at) else place
            at = at[(place - first) % 2 == 0]
            left -= len(at)
            gone = after[at]
            symbol[at], after[at], rank[gone], rank[at] = merged[at], after[gone], NONE, NONE
            inner = after[at] < size
            before[after[at][inner]] = at[inner]
            ahead = before[at]
            ahead = ahead[ahead >= 0]
            rank[ahead] = NONE
            look(np.unique(np.r_[at, ahead]))
        return left + int(extra.sum())

    def count(self, words: list[str]) -> np.ndarray:
        """The number of symbols that are left of each word."""
        symbol, extra = self.letters("".join(words))
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        total = np.bincount(word, extra, len(words)).astype(np.int64)
        rank, merged = np.full(len(symbol), NONE), np.zeros(len(symbol), np.int64)
        inner = np.flatnonzero(word[1:] == word[:-1])
        rank[inner], merged[inner] = self.rank(symbol[inner], symbol[inner + 1])
        while len(symbol):
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            lowest = np.minimum.reduceat(rank, starts)
            sizes = np.diff(np.r_[starts, len(symbol)])
            done = lowest == NONE
            total[word[starts[done]]] += sizes[done]
            least = np.flatnonzero(rank == np.repeat(lowest, sizes))
            least = least[rank[least] != NONE]
            first = least[np.r_[True, word[least[1:]] != word[least[:-1]]]] if len(least) else least
            keep = np.repeat(~done, sizes)
            symbol[first] = merged[first]
            keep[first + 1] = False
            at = (np.cumsum(keep) - 1)[first]
            symbol, word, rank, merged = symbol[keep], word[keep], rank[keep], merged[keep]
            for i in (at, at[at > 0] - 1):
                new, into = self.rank(symbol[i], symbol[np.minimum(i + 1, len(symbol) - 1)])
                joined = (i + 1 < len(symbol)) & (word[np.minimum(i + 1, len(symbol) - 1)] == word[i])
                rank[i], merged[i] = np.where(joined, new, NONE), into
        return total

    def texts(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text."""
        cut = [re.findall(r" *[^ \n]+| +|\n", self.prefix + t) if t else [] for t in texts]
        known = self.known if len(self.known) < self.remembered else {}
        if new := list({w for words in cut for w in words} - known.keys()):
            short = [w for w in new if len(w) < LONG]
            known.update(zip(short, self.count(short).tolist()))
            known.update((w, self.count_long(w)) for w in new if len(w) >= LONG)
        self.known = known
        return [sum(map(known.__getitem__, words)) for words in cut]


def token_count(text: Column, model_file: str) -> Column:
    """Number of tokens of a text column, without begin, end or other added tokens; null and empty texts have none.

    The model file must be at the same path on every executor.
    """
    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        merger = PairMerger(model_file)
        for batch in batches:
            texts = batch.fillna("").tolist()
            yield pd.Series([n for i in range(0, len(texts), 500) for n in merger.texts(texts[i:i + 500])], dtype="int64")

    return tokens(text)


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 4096) -> DataFrame:
    """Size of each document in bytes and tokens, and whether it is over a model's context ``limit``.

    ``docs`` needs doc_id and text; other columns are not read.  Returns one
    row for each row of ``docs``, whatever its id: repeated rows are counted
    as often as they come.
    """
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), token_count(F.col("text"), vocabulary).alias("n_tokens")
    ).withColumn("over_limit", F.col("n_tokens") > limit)


def default_vocabulary() -> str:
    """The 32,000-piece vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
