"""What the jobs over a folder of documents return, against plain computations."""

import hashlib
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
from tokenizers import Tokenizer

from eventide.llm.packing import packed_documents
from eventide.llm.quality import document_quality
from eventide.llm.secret_scan import document_secrets


def texts_of(folder):
    return {d["doc_id"]: d["text"] or "" for d in pq.read_table(f"{folder}/documents.parquet").to_pylist()}


def test_packed_pieces_rebuild_every_document(spark, sf0001):
    documents = texts_of(sf0001)
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in packed_documents(spark, sf0001).collect():
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append(row)
    assert pieces.keys() == documents.keys()
    for doc_id, text in documents.items():
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        at = 0
        for piece in sorted(pieces[doc_id], key=lambda p: p.start):
            assert piece.start == at and piece.doc_tokens == len(ids)
            at += piece.length
            assert piece.ids_crc32 == zlib.crc32(np.array(ids[piece.start : at], "<u4").tobytes())
        assert at == len(ids)
    for held in sequences.values():
        at = 0
        for piece in sorted(held, key=lambda p: p.offset):
            assert piece.offset == at
            at += piece.length
        assert at <= 1024


def test_secrets_equal_a_search_of_every_text(spark, sf001):
    documents = texts_of(sf001)
    assigned = re.compile(
        r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
    )
    got = document_secrets(spark, sf001).collect()
    assert sorted(r.doc_id for r in got) == sorted(documents) and any(r.n_assign for r in got)
    for row in got:
        text = documents[row.doc_id]
        kinds = [
            [m.span() for m in assigned.finditer(text) if len(m[2]) >= 6],
            [m.span() for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20],
            [m.span() for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24],
        ]
        assert [row.n_assign, row.n_access, row.n_hex] == [len(spans) for spans in kinds]
        found = sorted((start, kind, end) for kind, spans in enumerate(kinds) for start, end in spans)
        listed = [f"{('assign', 'access', 'hex')[kind]}:{start}:{end}" for start, kind, end in found]
        assert row.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(row.spans.split(","))


def test_quality_scores_of_documents_kept_out_of_training(spark, sf001):
    labels = {r["doc_id"]: r["quality"] for r in pq.read_table(f"{sf001}/labels.parquet").to_pylist()}
    got = document_quality(spark, sf001).collect()
    assert len(got) == pq.read_metadata(f"{sf001}/documents.parquet").num_rows
    for row in got:
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
    unseen = [r.predicted == labels[r.doc_id] for r in got if r.held_out and labels.get(r.doc_id) is not None]
    assert len(unseen) > 20 and sum(unseen) / len(unseen) > 0.9
