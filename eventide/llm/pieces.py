"""Encoding text into vocabulary pieces with the best total score, and decoding.

An Aho-Corasick automaton reports every piece that ends at a position while it
reads the text once. Each report may improve the best score of a cut at that
position, so the best path is known when the text ends. Characters that no
piece covers become byte pieces, which makes decoding exact for every text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructField, StructType

from eventide.llm.tables import read

#: How a vocabulary writes a space.
SPACE = "▁"
LETTERS = "A-Za-z\u00c0-\u024f"
#: No piece continues from a word into a space, or from letters into other
#: characters or back, so these parts of a text are encoded apart.
WORD = re.compile(f" *[{LETTERS}]+| *[^ {LETTERS}]+| +")
#: What a character without a piece costs beyond the worst piece.
UNKNOWN_PENALTY = 10.0
#: Length, id and score of a character that no piece covers.
SINGLE = (1, -1, 0.0)
REMEMBERED_CHARACTERS = 48
REMEMBERED_WORDS = 300_000
#: Texts whose ids are held in memory together.
DOCUMENTS_AT_ONCE = 200

ENCODED = StructType([StructField("pieces", ArrayType(IntegerType())), StructField("restored", BooleanType())])


class PieceCodec(dict):
    """Ids per word, as little-endian 32-bit numbers; a dictionary of words encoded before."""

    def __init__(self, pieces: dict[str, tuple[int, float]], byte_ids: list[int]):
        """``pieces``: text (with plain spaces) to id and score; ``byte_ids``: the piece of each byte."""
        super().__init__()
        if any(WORD.fullmatch(piece) is None for piece in pieces):
            raise ValueError("a piece spans two words")
        self.byte_ids = byte_ids
        self.unknown = min((score for _, score in pieces.values()), default=0.0) - UNKNOWN_PENALTY
        self.automaton = ahocorasick.Automaton()
        for piece, (id_, score) in pieces.items():
            self.automaton.add_word(piece, (len(piece), id_, score))
        self.automaton.make_automaton()
        self.bytes_of = {id_: piece.encode() for piece, (id_, _) in pieces.items()}
        self.bytes_of |= {id_: bytes([b]) for b, id_ in enumerate(byte_ids)}

    def best_path(self, word: str) -> list[int]:
        # best[i] is the score up to and with character i; the last entry, also best[-1], stands before the word.
        best, back, reached = [0.0] * (len(word) + 1), [SINGLE] * len(word), 0
        for end, piece in self.automaton.iter(word) if len(self.automaton) else ():
            while reached <= end:  # until a piece does better, the next character stands alone
                best[reached] = best[reached - 1] + self.unknown
                reached += 1
            total = best[end - piece[0]] + piece[2]
            if total > best[end]:
                best[end], back[end] = total, piece
        ids, at = [], len(word) - 1
        while at >= 0:
            length, id_, _ = back[at]
            ids += [id_] if id_ >= 0 else [self.byte_ids[b] for b in reversed(word[at].encode())]
            at -= length
        return ids[::-1]

    def __missing__(self, word: str) -> bytes:
        ids = np.array(self.best_path(word), "<i4").tobytes()
        if len(word) <= REMEMBERED_CHARACTERS:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text; a space is put before its first word."""
        return np.frombuffer(b"".join(map(self.__getitem__, WORD.findall(f" {text}"))), "<i4") if text else np.empty(0, "<i4")

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode()[1:]


@cache
def codec(model_file: str) -> PieceCodec:
    """The codec of a model's pieces, built once per Python process."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    pieces = {model.id_to_piece(i).replace(SPACE, " "): (i, model.get_score(i)) for i in plain}
    return PieceCodec(pieces, [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])


def with_pieces(docs: DataFrame, model_file: str, text_column: str = "text") -> DataFrame:
    """``docs`` with ``pieces``, the ids of each whole text, and ``restored``, whether decoding them gave the text back.

    Null and empty texts have no pieces. Repeated rows get the same ids;
    existing columns of these names are replaced.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(model_file)
        for batch in batches:
            for start in range(0, batch.num_rows, DOCUMENTS_AT_ONCE):
                part = batch.slice(start, DOCUMENTS_AT_ONCE)
                texts = [t or "" for t in part.column("text").to_pylist()]
                ids = [own.encode(t) for t in texts]
                restored = [own.decode(i) == t for i, t in zip(ids, texts, strict=True)]
                ends = pa.array(np.cumsum([0, *map(len, ids)]), pa.int32())
                pieces = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(ids), pa.int32()))
                yield pa.RecordBatch.from_arrays([part.column("row"), pieces, pa.array(restored)], ["row", *ENCODED.names])

    row = F.struct(*[c for c in docs.columns if c not in ENCODED.names]).alias("row")
    rows = docs.select(row, F.col(text_column).alias("text"))
    return rows.mapInArrow(encode, StructType([rows.schema["row"], *ENCODED.fields])).select("row.*", *ENCODED.names)


def with_decoded(docs: DataFrame, model_file: str, pieces_column: str = "pieces") -> DataFrame:
    """``docs`` with ``decoded``, the text of the ids in ``pieces_column``; null and empty arrays give an empty text."""

    def decode(rows: pd.Series) -> pd.Series:
        return pd.Series([codec(model_file).decode(np.asarray(ids)) if ids is not None and len(ids) else "" for ids in rows], dtype=object)

    return docs.withColumn("decoded", F.pandas_udf(decode, StringType())(pieces_column))


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The piece ids of every document, and whether decoding gives the text back."""
    model = f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    docs = with_pieces(read(spark, tables_dir, "documents").select("doc_id", "text"), model)
    return docs.select("doc_id", F.size("pieces").alias("n_pieces"), "pieces", "restored")
