"""Token counts by greedy longest match in linear time, without building tokens.

The vocabulary is a trie over bytes. Where no longer token can follow, a node's
failure link leads to the node of the text that greedy matching has not yet
consumed, and a number says how many tokens it has taken on the way. A word is
then counted in one pass over its bytes, whatever the vocabulary.
"""

from __future__ import annotations

import base64
import os
import re
from collections import deque
from functools import cache
from pathlib import Path

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from eventide.llm.tables import read

#: A word with the space before it, or white space on its own.
WORD = re.compile(rb" ?[^\s]+|\s+")
#: Longer words are counted anew each time; shorter ones are remembered.
REMEMBERED_BYTES = 48
REMEMBERED_WORDS = 500_000

COUNTS = StructType([StructField("n_words", LongType(), False), StructField("n_tokens", LongType(), False)])


class TokenCounter(dict):
    """Tokens per word (bytes); a dictionary of words counted before."""

    def __init__(self, vocabulary: set[bytes]):
        super().__init__()
        # All single bytes are tokens, so every text can be cut into tokens.
        vocabulary = vocabulary | {bytes([b]) for b in range(256)}
        self.next: list[dict[int, int]] = [{}]
        token = [False]
        for entry in vocabulary - {b""}:
            node = 0
            for byte in entry:
                if byte not in self.next[node]:
                    self.next[node][byte] = len(self.next)
                    self.next.append({})
                    token.append(False)
                node = self.next[node][byte]
            token[node] = True
        self.fail, self.taken = [0] * len(self.next), [0] * len(self.next)
        waiting = deque([0])
        while waiting:
            parent = waiting.popleft()
            for byte, node in self.next[parent].items():
                if token[node]:
                    self.taken[node] = 1
                else:
                    at, taken = self.fail[parent], self.taken[parent]
                    while byte not in self.next[at]:
                        at, taken = self.fail[at], taken + self.taken[at]
                    self.fail[node], self.taken[node] = self.next[at][byte], taken
                waiting.append(node)

    def __missing__(self, word: bytes) -> int:
        follow, fail, taken = self.next, self.fail, self.taken
        node = count = 0
        for byte in word:
            while byte not in follow[node]:
                count += taken[node]
                node = fail[node]
            node = follow[node][byte]
        while node:
            count += taken[node]
            node = fail[node]
        if len(word) <= REMEMBERED_BYTES:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = count
        return count


@cache
def token_counter(ranks_file: str) -> TokenCounter:
    """The counter of a rank file's vocabulary, built once per Python process."""
    return TokenCounter({base64.b64decode(line.split()[0]) for line in Path(ranks_file).read_bytes().splitlines()})


def with_token_counts(docs: DataFrame, ranks_file: str, text_column: str = "text") -> DataFrame:
    """``docs`` with ``n_words`` and ``n_tokens`` of each whole text.

    A token never spans two words; a word includes the space before it. Null
    and empty texts have no words and no tokens, and repeated rows get the same
    counts. Existing columns of these names are replaced.
    """

    def count(texts: pd.Series) -> pd.DataFrame:
        counter = token_counter(ranks_file)
        words = (WORD.findall((t or "").encode()) for t in texts)
        return pd.DataFrame([(len(w), sum(map(counter.__getitem__, w))) for w in words], columns=COUNTS.names)

    kept = docs.drop(*COUNTS.names)
    counted = kept.select(F.struct("*").alias("row"), F.pandas_udf(count, COUNTS)(F.col(text_column)).alias("counts"))
    return counted.select("row.*", "counts.*")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and greedy tokens of every document."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return with_token_counts(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken").drop("text")
