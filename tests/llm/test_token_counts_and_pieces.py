import os
import random
import re

import numpy as np
import pytest

from eventide.llm.pieces import PieceCodec, codec, with_decoded, with_pieces
from eventide.llm.token_counts import WORD, TokenCounter, token_counter, with_token_counts

RANKS = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"
MODEL = f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"


def greedy(word, vocabulary):
    count = at = 0
    while at < len(word):
        at = next((e for e in range(len(word), at + 1, -1) if word[at:e] in vocabulary), at + 1)
        count += 1
    return count


def best_score(word, pieces, unknown):
    best = [0.0]
    for end in range(1, len(word) + 1):
        found = [best[end - 1] + unknown]
        found += [best[s] + pieces[word[s:end]][1] for s in range(end) if word[s:end] in pieces]
        best.append(max(found))
    return best[-1]


def test_counts_and_scores_match_brute_force():
    rng = random.Random(1)
    for _ in range(150):
        made = {"".join(rng.choice("abc") for _ in range(rng.randint(1, 6))) for _ in range(rng.randint(1, 14))}
        counter = TokenCounter({t.encode() for t in made})
        pieces = {t: (i + 256, -rng.random() * 9) for i, t in enumerate(sorted(made))}
        own = PieceCodec(pieces, list(range(256)))
        score = {i: s for i, s in pieces.values()}
        for _ in range(20):
            word = "".join(rng.choice("abcdé") for _ in range(rng.randint(1, 30)))
            assert counter[word.encode()] == greedy(word.encode(), {t.encode() for t in made})
            ids = own.best_path(word)
            assert b"".join(own.bytes_of[i] for i in ids).decode() == word
            singles = len(b"".join(own.bytes_of[i] for i in ids if i < 256).decode())
            total = sum(score.get(i, 0.0) for i in ids) + singles * own.unknown
            assert total == pytest.approx(best_score(word, pieces, own.unknown))


def texts():
    rng = random.Random(2)
    words = ["the", " ", "▁", "Straße", "\n", "漢字", "🙂", "internationalisation", "x" * 90, "\t", "<s>", "<0x0A>"]
    made = ["".join(rng.choice(words) + rng.choice(["", " "]) for _ in range(rng.randint(1, 60))) for _ in range(100)]
    return [None, "", " ", "  a", "a" * 300_000, "word " * 200_000, *made, made[0]]


def test_whole_texts(spark):
    rows = list(enumerate(texts()))
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'' AS pieces", "1 AS n_words", "2 AS row")
    counter = token_counter(RANKS)
    given = dict(rows)
    for r in with_token_counts(df.repartition(3), RANKS).collect():
        words = WORD.findall((given[r.doc_id] or "").encode())
        assert (r.n_words, r.n_tokens) == (len(words), sum(counter[w] for w in words)) and r.row == 2
    restored = with_decoded(with_pieces(df.repartition(3), MODEL), MODEL).select("doc_id", "decoded", "restored").collect()
    assert {r.doc_id: r.decoded for r in restored} == {i: t or "" for i, t in rows}
    assert all(r.restored for r in restored)
    empty = df.where("false")
    assert with_token_counts(empty, RANKS).count() == with_pieces(empty, MODEL).count() == 0


def test_pieces_never_cross_the_parts_encoded_apart():
    with pytest.raises(ValueError):
        PieceCodec({"a.": (256, -1.0)}, list(range(256)))
    own = codec(MODEL)
    text = " Ça va?! x²+y² = 10\n\tfor(i) 漢字é__init__  "
    whole = [i for w in re.findall(r" *[^ ]+| +", f" {text}") for i in own.best_path(w)]
    assert own.encode(text).tolist() == whole


def test_published_vocabularies():
    vocabulary = {word for word in (b" the", b" quick", b"est", b"ness")}
    counter = token_counter(RANKS)
    assert all(counter[w] == 1 for w in vocabulary)
    assert codec(MODEL).decode(np.asarray(codec(MODEL).encode("a b"))) == "a b"
