"""The registered corpus jobs and the pipeline: their columns, folds, thresholds and checksums."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections import defaultdict

import numpy as np
import pytest

import corpus_pipeline
from rankloom.llm import queries
from table_reader import table_rows

JOBS = {
    queries.nearest_embeddings: "query_id:bigint,rank:int,vec_id:bigint,score:bigint",
    queries.document_token_counts: "doc_id:bigint,n_bytes:bigint,n_tokens:bigint,over_limit:boolean",
    queries.document_token_files: "doc_id:bigint,start:bigint,n_tokens:bigint,ids_crc32:bigint",
    queries.document_sequences: "doc_id:bigint,piece:int,start:bigint,length:bigint,ids_crc32:bigint,sequence_id:bigint,offset:bigint",
    queries.document_licenses: "doc_id:bigint,license:string,contained:double,first_word:bigint",
    queries.document_languages: "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
    queries.document_pieces: "doc_id:bigint,n_pieces:bigint,ids_crc32:bigint,restored:boolean",
    queries.document_toxicity: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    queries.document_copies: "doc_id:bigint,keep_id:bigint,group_size:bigint,kept:boolean,text_sha256:string",
    queries.document_near_copies: "doc_id:bigint,n_shingles:bigint,component_id:bigint,kept:boolean",
    queries.source_report: "lang:string,source:string,part:string,item:string,value:bigint,rank:int",
    queries.document_infills: "doc_id:bigint,n:bigint,form:string,prefix_chars:bigint,middle_chars:bigint,output_sha256:string,restored_sha256:string",
    queries.document_contamination: "doc_id:bigint,n_words:bigint,n_hit:bigint,n_items:bigint,items_sha256:string,contaminated:boolean",
    corpus_pipeline.run: "doc_id:bigint,piece:int,start:bigint,length:bigint,ids_crc32:bigint,sequence_id:bigint,offset:bigint",
}


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def documents(folder):
    return {i: (text or "", lang) for i, text, lang in table_rows(folder, "documents", ["doc_id", "text", "lang"])}


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_empty_tables(spark, folder, tmp_path, job):
    for name in ("documents", "embeddings", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    result = job(spark, str(tmp_path))
    assert ",".join(f"{f.name}:{f.dataType.simpleString()}" for f in result.schema.fields) == JOBS[job]
    assert result.collect() == []


def test_tokens(spark, folder, documents):
    import sentencepiece
    from tokenizers import Tokenizer

    pieces = sentencepiece.SentencePieceProcessor(model_file=f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")
    for r in queries.document_token_counts(spark, folder).collect():
        text = documents[r.doc_id][0]
        n = len(pieces.encode(text))
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(text.encode()), n, n > 4096)
    for r in queries.document_pieces(spark, folder).collect():
        ids = pieces.encode(documents[r.doc_id][0])
        assert (r.n_pieces, r.ids_crc32) == (len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        assert r.restored == (pieces.decode(ids) == documents[r.doc_id][0])

    words = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    start = 0
    for r in sorted(queries.document_token_files(spark, folder).collect()):
        ids = [*words.encode(documents[r.doc_id][0], add_special_tokens=False).ids, 1]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)

    characters = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    placed = queries.document_sequences(spark, folder).collect()
    sequences, found = defaultdict(list), defaultdict(list)
    for r in placed:
        sequences[r.sequence_id].append((r.offset, r.length))
        found[r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
    for parts in sequences.values():
        assert [at for at, _ in sorted(parts)] == np.cumsum([0, *[n for _, n in sorted(parts)]])[:-1].tolist()
        assert sum(n for _, n in parts) <= 1024
    assert set(found) == set(documents)
    for doc_id, parts in found.items():
        ids = [*characters.encode(documents[doc_id][0], add_special_tokens=False).ids, 2]
        start = 0
        for i, (piece, begin, length, checksum) in enumerate(sorted(parts)):
            assert (piece, begin, checksum) == (i, start, zlib.crc32(np.array(ids[start : start + length], "<u4").tobytes()))
            assert length == 1024 or i == 0
            start += length
        assert start == len(ids)
    assert len(sequences) <= 1.05 * -(-sum(r.length for r in placed) // 1024)


def test_classifiers_hold_out_their_folds(spark, data_root):
    folder = f"{data_root}/sf0.01"
    langs = dict(table_rows(folder, "documents", ["doc_id", "lang"]))
    rows = queries.document_languages(spark, folder).collect()
    assert {r.doc_id for r in rows} == set(langs)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in rows)
    held_out = [r for r in rows if r.held_out]
    assert np.mean([r.lang_pred == langs[r.doc_id] for r in held_out]) > 0.95
    scored = queries.document_toxicity(spark, folder).collect()
    assert {r.doc_id for r in scored} == set(langs)
    for r in scored:
        assert (r.held_out, r.predicted) == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1, int(r.score >= 0.7))


def test_copies(spark, folder, documents):
    groups = defaultdict(list)
    for doc_id, (text, _) in documents.items():
        groups[hashlib.sha256(text.encode()).hexdigest()].append(doc_id)
    for r in queries.document_copies(spark, folder).collect():
        group = groups[r.text_sha256]
        assert r.doc_id in group
        assert (r.keep_id, r.group_size, r.kept) == (max(group), len(group), r.doc_id == max(group))


def test_nearest_embeddings(spark, folder):
    rows = [(i, v) for i, v in table_rows(folder, "embeddings", ["vec_id", "embedding"]) if v is not None and None not in v and np.isfinite(v).all()]
    vectors = np.floor(1024 * np.array([v for _, v in rows], np.float64)).astype(np.int64)
    expected = set()
    for n, (query, _) in enumerate(rows):
        if query % 100 == 0:
            ranked = sorted((-int(s), i) for (i, _), s in zip(rows, vectors @ vectors[n], strict=True) if i != query)[:10]
            expected |= {(query, at + 1, i, -s) for at, (s, i) in enumerate(ranked)}
    assert set(map(tuple, queries.nearest_embeddings(spark, folder).collect())) == expected


def test_pipeline_keeps_one_of_each_group_and_no_toxic_text(spark, folder, documents):
    packed = {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()}
    toxic = {r.doc_id for r in queries.document_toxicity(spark, folder).collect() if r.predicted}
    assert packed and not packed & toxic
    texts = [documents[i][0] for i in packed]
    assert len(texts) == len(set(texts))
    # Of every group of near copies without a toxic text, some document stays.
    groups = defaultdict(set)
    for r in queries.document_near_copies(spark, folder).collect():
        groups[r.component_id].add(r.doc_id)
    clean = [g for g in groups.values() if not g & toxic and all(any(c.isalpha() for c in documents[i][0]) for i in g)]
    assert np.mean([bool(g & packed) for g in clean]) > 0.98
