"""The corpus operators against plain Python and the tokenizer libraries, on rows made up here."""

from __future__ import annotations

import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rankloom.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from rankloom.llm.id_codec import decode_ids, encode_ids
from rankloom.llm.id_files import read_token_ids, write_token_ids
from rankloom.llm.language import predict_languages, train_language_model
from rankloom.llm.licenses import full_texts, license_notices, names_in, without_overlaps
from rankloom.llm.near_dedup import near_duplicates
from rankloom.llm.packing import pack, packing_plan, token_pieces
from rankloom.llm.piece_codec import PieceCodec, decode_pieces, encode_pieces
from rankloom.llm.token_counts import token_counts
from rankloom.llm.token_ids import TextEncoder
from rankloom.llm.top_products import cells_to_search, top_products
from rankloom.llm.toxicity import score_toxicity, train_toxicity_model
from rankloom.sources.text import read_table

FOLDER = os.environ["TOKENIZER_DIR"]
# "a.b" and "key" must not confuse an operator.
SCHEMA = "doc_id long, text string, `a.b` string, key int"
ODD = ["", None, " ", "a", " a  b\n", "x y　z", "<|endoftext|> it's <s>", "é Ü ▁ ß\t​", "word " * 3000, "Ünï" * 400]


def table(spark, texts, schema=SCHEMA):
    return spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(texts)], schema).repartition(3)


def test_token_counts_and_pieces_match_the_library(spark):
    import sentencepiece

    path = f"{FOLDER}/piece_bpe_32k.model"
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = [*ODD, "The quick brown fox, 12.5 % of them;   jumped!", "The quick brown fox"]
    documents = table(spark, texts)
    counted = {r.doc_id: r.n_tokens for r in token_counts(documents, path).collect()}
    assert counted == {i: len(library.encode(t or "")) for i, t in enumerate(texts)}
    encoded = encode_pieces(documents, path)
    for r in decode_pieces(encoded, path).collect():
        ids = library.encode(r.text or "")
        assert np.frombuffer(r.ids, "<u4").tolist() == ids
        assert r.decoded == (r.text or "").replace("▁", " ")
    assert token_counts(documents.limit(0), path).count() == 0


def test_long_words_are_encoded_like_others():
    import sentencepiece

    path = f"{FOLDER}/piece_bpe_32k.model"
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    random = np.random.default_rng(11)
    texts = ["a" * 5000, "the" * 9000, "ñß" * 300]
    texts += ["".join(random.choice(list("etaoinshrdlu.-,0ü漢"), n)) for n in (63, 64, 65, 200, 60_000)]
    ids, offsets = PieceCodec(path).encode(pa.array(texts))
    for text, a, b in zip(texts, offsets[:-1], offsets[1:], strict=True):
        assert ids[a:b].tolist() == library.encode(text)


@pytest.mark.parametrize("count", [0, 1, 127, 129, 40_000])
@pytest.mark.parametrize("alphabet", [1, 50, 50_000])
def test_id_blocks_round_trip(count, alphabet):
    random = np.random.default_rng(count)
    ids = np.repeat(random.integers(0, alphabet, count // 3 + 1), 3)[:count].astype(np.uint32)
    block = encode_ids(ids)
    assert (decode_ids(block) == ids).all()
    if count:
        with pytest.raises(ValueError):
            decode_ids(block[:-1] + bytes([block[-1] ^ 1]))


def test_token_files_and_packing(spark, tmp_path):
    from tokenizers import Tokenizer

    path = f"{FOLDER}/byte_bpe_50k.json"
    library = Tokenizer.from_file(path)
    documents = table(spark, ODD)
    ids = [[*library.encode(t or "", add_special_tokens=False).ids, 2] for t in ODD]
    write_token_ids(documents, f"{tmp_path}/ids", path, end_id=2)
    stored = sorted(read_token_ids(spark, f"{tmp_path}/ids").collect())
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in stored] == ids
    assert [r.start for r in stored] == np.cumsum([0, *map(len, ids[:-1])]).tolist()

    placed = pack(token_pieces(documents, path, end_id=2, capacity=64), 64).collect()
    for r in placed:
        assert np.frombuffer(r.ids, "<u4").tolist() == ids[r.doc_id][r.start : r.start + r.length]
    assert sum(r.length for r in placed) == sum(map(len, ids))
    sequences: dict[int, int] = {}
    for r in sorted(placed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 64


def test_quick_word_merges_match_the_library():
    from tokenizers import Tokenizer

    path = f"{FOLDER}/word_bpe_49k.json"
    library, encoder = Tokenizer.from_file(path), TextEncoder(path)
    assert encoder.quick is not None
    random = np.random.default_rng(12)
    vocabulary = np.array([t.removesuffix("</w>") for t in library.get_vocab()])
    letters = np.array(list("aaeinorst'sdlmv.,-!0123ÉéßİŁΣ漢\x01e\u0301\u0338<"))
    texts = [" ".join("".join(random.choice(letters, random.integers(1, 12))) for _ in range(400)) for _ in range(60)]
    texts += ["".join(random.choice(vocabulary, 3)) + " " + "".join(random.choice(vocabulary, 2)) for _ in range(30_000)]
    ids, offsets = encoder.encode(pa.array(texts))
    for text, expected, a, b in zip(texts, library.encode_batch(texts, add_special_tokens=False), offsets[:-1], offsets[1:], strict=True):
        assert ids[a:b].tolist() == expected.ids, text


def test_packing_finds_full_combinations():
    plan = packing_plan({6: 2, 5: 2, 4: 2, 3: 2, 2: 1}, 10)
    assert sum(times for times, _ in plan) == 4
    assert sum(times * n for times, used in plan for n in used.values()) == 9


def test_exact_duplicates(spark):
    rows = [(i, "copy" if i % 3 == 0 else f"text {i % 50}", "x", None) for i in range(300)] + [(900, None, "x", 1), (901, "", "x", 1)]
    documents = spark.createDataFrame(rows, SCHEMA)
    groups: dict[str, list[int]] = {}
    for i, text, *_ in rows:
        groups.setdefault(text or "", []).append(i)
    for r in exact_duplicates(documents).collect():
        group = next(g for g in groups.values() if r.doc_id in g)
        assert (r.keep_id, r.group_size, r.kept) == (max(group), len(group), r.doc_id == max(group))
    kept = drop_exact_duplicates(documents.union(documents))
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(map(max, groups.values()))


def test_near_duplicates_against_all_pairs(spark):
    random = np.random.default_rng(3)
    texts: list[str | None] = [None, "", "Two words", "two  WORDS", "two other"]
    for _ in range(12):
        words = [f"w{n}" for n in random.integers(0, 5000, random.integers(5, 120))]
        for _ in range(8):  # each version changes the one before
            texts.append(" ".join(words))
            words[int(random.integers(0, len(words)))] = f"new{random.integers(0, 10**6)}"
    sets = []
    for t in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    found = near_duplicates(table(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(s), root[i], root[i] == i) for i, s in enumerate(sets)
    }


def test_near_duplicates_of_small_sets_and_repeated_keys(spark):
    random = np.random.default_rng(8)
    texts = []
    for _ in range(300):  # five to eight words: one shingle to four
        words = [f"w{n}" for n in random.integers(0, 10**6, 8)]
        texts += [" ".join(words), " ".join(words[:7]), " ".join(words[:5])]
    texts += [" ".join(["same", *"abcd", *map(str, random.integers(0, 99, 4))]) for _ in range(60)]
    found = {r.doc_id: r.component_id for r in near_duplicates(table(spark, texts)).collect()}
    assert all(found[i + 1] == found[i] == i for i in range(0, 900, 3))
    assert all(found[i + 2] == i + 2 for i in range(0, 900, 3))
    # Two texts share the key 5; only one of them is like the text of 3.
    words = [f"v{n}" for n in range(60)]
    rows = [(3, " ".join(words), "a"), (5, " ".join([*words, "more"]), "b"), (5, "Something else is written here.", "c")]
    placed = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, tag string"), carry=("tag",))
    assert {(r.doc_id, r.tag, r.component_id) for r in placed.collect()} == {(3, "a", 3), (5, "b", 3), (5, "c", 5)}


def test_large_group_of_near_copies(spark):
    # Every copy changes some words of one text, so most copies are too far from most others.
    random = np.random.default_rng(9)
    base = [f"w{n}" for n in range(150)]
    texts = []
    for i in range(700):
        words = list(base)
        for at in random.integers(0, 150, 3 + i % 3):
            words[at] = f"new{random.integers(0, 10**9)}"
        texts.append(" ".join(words))
    sets = [frozenset(tuple(t.split()[i : i + 5]) for i in range(146)) for t in texts]
    root = list(range(len(texts)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                one, other = top(i), top(j)
                root[max(one, other)] = min(one, other)
    found = near_duplicates(table(spark, texts)).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: top(i) for i in range(len(texts))}
    assert 1 < len(set(map(top, range(len(texts))))) < len(texts)


def test_top_products_against_all_pairs(spark):
    random = np.random.default_rng(5)
    vectors = random.integers(-9, 9, (300, 4))
    vectors[100:200] = vectors[0]  # many ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(500, None)]
    found = top_products(spark.createDataFrame(rows, "vec_id long, vector array<long>"), F.col("vec_id") % 50 == 0, 5)
    expected = set()
    for q in range(0, 300, 50):
        ranked = sorted((-int(v @ vectors[q]), i) for i, v in enumerate(vectors) if i != q)[:5]
        expected |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(ranked)}
    assert {tuple(r) for r in found.collect()} == expected


def test_large_products_are_exact(spark):
    vectors = [[100_000 * 1024 + i, 2**30 + 7 * i, -(2**29)] for i in range(40)]
    rows = [(i, v) for i, v in enumerate(vectors)]
    found = top_products(spark.createDataFrame(rows, "vec_id long, vector array<long>"), F.col("vec_id") % 20 == 0, 3)
    expected = set()
    for q in (0, 20):
        ranked = sorted((-sum(a * b for a, b in zip(v, vectors[q], strict=True)), i) for i, v in enumerate(vectors) if i != q)[:3]
        expected |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(ranked)}
    assert {tuple(r) for r in found.collect()} == expected


def test_distant_cells_are_not_searched():
    centres = np.array([[100.0, 0], [0, 100], [-100, 0]])
    query, cell = cells_to_search(np.array([[10.0, 1], [-1, 30]]), np.array([11, 11]), centres, np.array([50, 50, 50]), np.array([5.0, 5, 5]))
    assert list(zip(query.tolist(), cell.tolist(), strict=True)) == [(0, 0), (1, 1)]


def test_license_notices(spark):
    filler = " ".join(f"w{i}" for i in range(97))
    texts = [f"{filler} Released under the MIT License. {filler}", filler, None, "", "LICENSED under the Apache license version 2.0"]
    found = {(r.doc_id, r.license, r.contained) for r in license_notices(table(spark, texts)).collect()}
    assert found == {(0, "MIT", 1.0), (4, "Apache-2.0", 1.0)}


def test_top_products_of_repeated_queries(spark):
    vectors = np.random.default_rng(6).integers(-9, 9, (90, 4))
    rows = [(max(0, i - 20), v.tolist()) for i, v in enumerate(vectors)]  # 21 queries share the key 0
    found = top_products(spark.createDataFrame([*rows, rows[0]], "vec_id long, vector array<long>"), F.col("vec_id") == 0, 5)
    expected = []
    for _, q in rows[:21]:
        ranked = sorted((-int(np.dot(v, q)), i) for i, v in rows if i)[:5]
        expected += [(0, n + 1, i, -s) for n, (s, i) in enumerate(ranked)]
    assert sorted(map(tuple, found.collect())) == sorted(expected)


@pytest.mark.parametrize(
    ("wording", "licenses"),
    [
        ("Licensed under the MIT License", {"MIT"}),
        ("All of it may be used under the terms and conditions of the MIT licence.", {"MIT"}),
        ("The code is under the GNU GPL, version 2 or later.", {"GPL-2.0"}),
        ("You may share it under version 3 of the GNU General Public License.", {"GPL-3.0"}),
        ("Published under the GNU Lesser General Public License v2.1", {"LGPL-2.1"}),
        (
            "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by\n"
            "# the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
            {"GPL-2.0"},
        ),
        ("Licensed under CC BY 4.0", {"CC-BY-4.0"}),
        ("Photo: A. Person, CC BY-SA 4.0", {"CC-BY-SA-4.0"}),
        ("Shared under a Creative Commons Attribution-NonCommercial 3.0 Unported License", {"CC-BY-NC-3.0"}),
        ("Dual-licensed under MIT or Apache-2.0.", {"MIT", "Apache-2.0"}),
        ("SPDX-License-Identifier: BSD-3-Clause", {"BSD-3-Clause"}),
        ("Unter mit Laub bedeckten Steinen; the apache tribe; under general public scrutiny", set()),
    ],
)
def test_licenses_named_in_other_words(wording, licenses):
    texts = pa.array([f"One two. {wording} "])
    assert {n.license for n in without_overlaps(list(names_in(texts)))} == licenses


def test_full_license_texts(spark):
    known = full_texts()
    filler = " ".join(f"w{i}" for i in range(333))
    names = sorted(known)
    changed = known["MIT"].replace("THE SOFTWARE IS", "THIS PROGRAM IS").replace("AUTHORS OR COPYRIGHT HOLDERS", "CONTRIBUTORS")
    texts = [f"{filler}\n{known[n]}\n{filler}" for n in names] + [f"{filler} {changed}"]
    found = license_notices(table(spark, texts)).collect()
    assert {(r.doc_id, r.license, r.first_word) for r in found} == {(i, n, 333) for i, n in enumerate([*names, "MIT"])}
    assert next(r.contained for r in found if r.doc_id == len(names)) < 1


def test_classifiers_learn_from_rows_they_are_given(spark):
    random = np.random.default_rng(7)
    # Invented languages and an invented insult.
    sounds = {"xa": ["ba", "ku", "mo"], "xb": ["shti", "ert", "onl"]}
    rows = []
    for i in range(400):
        lang = "xa" if i % 2 else "xb"
        words = ["".join(random.choice(sounds[lang], 3)) for _ in range(40)]
        if i % 5 == 0:
            words[int(random.integers(0, 40))] = "Grobnik!"
        rows.append((i, " ".join(words), lang, int(i % 5 == 0)))
    data = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    taught, asked = data.where("doc_id < 300"), data.where("doc_id >= 300")
    for r in predict_languages(asked, train_language_model(taught)).collect():
        assert r.lang_pred == r.lang
    for r in score_toxicity(asked, train_toxicity_model(taught.select("doc_id", "text"), taught)).collect():
        assert (r.score >= 0.7) == bool(r.toxic)
    blank = table(spark, [None, "", "12 34"])
    assert {(r.lang_pred, r.score) for r in predict_languages(blank, train_language_model(taught)).collect()} == {("und", 0.0)}


def test_toxicity_training_collects_no_texts(spark):
    # Made-up noise with an invented insult: about 50 MB, of which only 12 may be collected.
    noise = F.expr("concat_ws('', transform(sequence(1, 20000), i -> md5(cast(concat(doc_id, ' ', i) as binary))))")
    texts = spark.range(80).select(F.col("id").alias("doc_id"), (F.col("id") % 2).alias("toxic"))
    texts = texts.withColumn("text", F.concat(noise, F.when(F.col("toxic") == 1, " grobnik").otherwise(" hello")))
    conf = spark.sparkContext._jsc.sc().conf()
    before = conf.get("spark.driver.maxResultSize", "1g")
    conf.set("spark.driver.maxResultSize", "12m")
    try:
        model = train_toxicity_model(texts, texts)
    finally:
        conf.set("spark.driver.maxResultSize", before)
    toxic, clean = model.scores(pa.array(["grobnik", "hello"]))
    assert toxic > clean


def test_cleaning_keeps_columns_named_like_its_results(spark, data_root):
    folder = f"{data_root}/sf0.001"
    documents = read_table(spark, folder, "documents").orderBy("doc_id").limit(50)
    extra = {"score": F.lit("s"), "Lang_Pred": F.lit(1), "_toxicity": F.lit(None).cast("int"), "a.b": F.lit("x")}
    wide = documents.withColumns(extra)
    for stage in (corpus_pipeline.without_toxic_texts, corpus_pipeline.in_a_known_language, corpus_pipeline.one_of_each_group):
        kept = stage(spark, wide, folder)
        assert kept.columns == wide.columns
        rows = sorted(map(tuple, kept.collect()))
        assert rows == sorted((*r, "s", 1, None, "x") for r in stage(spark, documents, folder).collect())
        assert rows


def test_checksums_are_of_little_endian_ids(spark):
    encoded = encode_pieces(table(spark, ["a b"]), f"{FOLDER}/piece_bpe_32k.model").select("ids", F.crc32("ids").alias("crc")).first()
    assert encoded.crc == zlib.crc32(np.frombuffer(encoded.ids, "<u4").astype("<u4").tobytes())
