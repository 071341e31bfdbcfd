"""Token counts with a whole-token shortcut.

The vocabulary has no piece with a space mark after another character, so no merge crosses
the start of a run of spaces and a text splits there into pieces that are tokenised alone.
Before any text is read, every vocabulary string is encoded by itself; those that come back as
one token are proven to count 1 wherever they stand as a piece. Only the other pieces are
merged, by the tokenizer's own library.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_KNOWN = 500_000  # pieces that a task remembers besides the proven ones
MAX_KNOWN_CHARS = 1 << 24  # and their characters: without spaces, a whole paragraph is a piece
PIECES = re.compile(" *[^ ]+| +")
SPACE = "▁"


def pieces(text: str) -> list[str]:
    """The parts of a text that are tokenised alone, each without its first space: the library
    puts one before whatever it is given. A space mark in the text is a space to the library."""
    if not text:
        return []
    text = text.replace(SPACE, " ")
    if "  " in f" {text} ":
        return [p[1:] for p in PIECES.findall(" " + text)]
    return text.split(" ")


class PieceCounter:
    """Counts tokens of texts for one SentencePiece model, given as the file's bytes."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        vocabulary = [self.library.id_to_piece(i) for i in range(self.library.get_piece_size())]
        # Texts can be cut if marks only begin pieces and white space is kept as it is.
        inner = any(re.search(f"[^{SPACE}]{SPACE}", p) for p in vocabulary)
        self.splits = not inner and self.library.decode(self.library.encode(" a  b ")) == " a  b "
        words = [p[1:].replace(SPACE, " ") for p in vocabulary if p.startswith(SPACE)]
        self.proven = {w: 1 for w, ids in zip(words, self.library.encode(words, num_threads=1)) if len(ids) == 1}
        self.proven[""] = 1 if SPACE in vocabulary else len(SPACE.encode())  # a last space, alone
        self._forget()

    def _forget(self) -> None:
        self.known, self.chars = dict(self.proven), 0

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text."""
        if not self.splits:
            return [len(ids) for ids in self.library.encode(texts, num_threads=1)]
        split = [pieces(t) for t in texts]
        if len(self.known) > MAX_KNOWN or self.chars > MAX_KNOWN_CHARS:
            self._forget()
        new = list(set().union(*split).difference(self.known))
        self.chars += sum(map(len, new))
        self.known.update(zip(new, map(len, self.library.encode(new, num_threads=1))))
        return [sum(map(self.known.__getitem__, s)) for s in split]


def count_tokens(docs: DataFrame, model: bytes, limit: int = 4096) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit``
    tokens) for every row of ``docs``, as the SentencePiece library counts the whole text
    without begin and end tokens. ``model`` is the content of the model file.

    A null text counts as empty: 0 bytes, 0 tokens. Repeated rows stay repeated; other columns
    are ignored; an empty table gives an empty result.
    """

    @F.pandas_udf("long")
    def n_tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = PieceCounter(model)
        for texts in batches:
            parts = [texts.iloc[a : a + 500] for a in range(0, len(texts), 500)]
            yield pd.Series([n for part in parts for n in counter.count(part.tolist())], dtype="int64")

    text = F.coalesce("text", F.lit(""))
    counted = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), n_tokens(text).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
