import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from eventide.llm.byte_bpe import token_ids
from eventide.llm.packing import packed

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = f"{FOLDER}/byte_bpe_50k.tiktoken"


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")


def texts():
    rng = random.Random(1)
    words = ["the", "Straße", "naïve", "42", "漢字", "don't", "\n\n", "  ", "🙂", "<|endoftext|>", "x" * 50, "=>"]
    made = [" ".join(rng.choice(words) for _ in range(rng.randint(1, 700))) for _ in range(150)]
    return [None, "", " ", "a" * 100_000, " " * 5000, *made, made[0], made[0], " ".join(words * 4000)]


def test_ids_equal_the_published_tokenizer(tokenizer):
    for text in texts():
        assert token_ids(text, RANKS).tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids


def test_every_id_lies_in_one_piece_and_windows_are_full(spark, tokenizer):
    rows = list(enumerate(texts()))
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "0 AS ids", "'' AS start")
    pieces = packed(df.repartition(3), RANKS).toPandas()
    for doc_id, text in rows:
        own = pieces[pieces.doc_id == doc_id].sort_values("start")
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert np.concatenate([np.frombuffer(b, "<u4") for b in own["ids"]]).tolist() == ids
        assert own.start.tolist() == [0, *own.length.cumsum()[:-1]]
        assert set(own.doc_tokens) == {len(ids)}
    for _, sequence in pieces.groupby("sequence_id"):
        sequence = sequence.sort_values("offset")
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]]
        total = sequence.length.sum()
        assert total == sequence.sequence_tokens.iloc[0] <= 1024 and total & (total - 1) == 0
        assert sequence.step_group.nunique() == 1
    groups = pieces.groupby("step_group")
    assert (groups.length.sum() <= 65_536).all() and (groups.sequence_tokens.nunique() == 1).all()


def test_empty_table(spark):
    assert packed(spark.createDataFrame([], "doc_id long, text string"), RANKS).count() == 0
