"""The functions that apply the operators to whole tables, against plain versions of their results."""

import hashlib
import math
import re
import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from costgrid.llm import queries
from costgrid.llm.tokens import default_tokenizer
from tests.compare import data_dir

from .conftest import ODD

# Invented texts: licenses, and a language that only documents outside the training folds have.
NOTICES = ["Released under the MIT license, or under the mit license.", "Apache License, Version 2.0; CC-BY-NC 4.0", "under the MIT"]
TEXTS = {i: (text, lang) for i, (_, text, lang, _) in enumerate(ODD)}
TEXTS |= {100 + i: (text, "en") for i, text in enumerate(NOTICES)}
TEXTS |= {i: ("zug zurg zorg zag " * 9, "zz") for i in range(200, 260) if zlib.crc32(str(i).encode()) % 3 == 1}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, text, lang, "a") for i, (text, lang) in TEXTS.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{path}/documents.parquet")
    return path


def packed(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.fixture(scope="module")
def token_ids():
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return {i: tokenizer.encode(text or "", add_special_tokens=False).ids for i, (text, _) in TEXTS.items()}


def test_packed_pieces(spark, folder, token_ids):
    rows = queries.packed_pieces(spark, folder).collect()
    expected = {(i, at // 2048, at, len(part := [*ids, 0][at:at + 2048]), zlib.crc32(packed(part)))
                for i, ids in token_ids.items() for at in range(0, len(ids) + 1, 2048)}
    assert {(r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows} == expected and len(rows) == len(expected)
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        ends = np.cumsum([length for _, length in sorted(parts)])
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 2048
    assert len(sequences) <= math.ceil(sum(r.length for r in rows) / 2048) + 1


def test_token_file_contents(spark, folder, token_ids):
    expected, start = set(), 0
    for i in sorted(token_ids):
        ids = [*token_ids[i], 1]
        expected.add((i, start, len(ids), zlib.crc32(packed(ids))))
        start += len(ids)
    rows = queries.token_file_contents(spark, folder).select("doc_id", "start", "n_tokens", "ids_crc32").collect()
    assert Counter(map(tuple, rows)) == Counter(expected)


def test_encoded_documents(spark, folder, token_ids):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    expected = {(i, len(ids), hashlib.sha256(packed(ids)).hexdigest(),
                 hashlib.sha256(tokenizer.decode(ids, skip_special_tokens=False).encode()).hexdigest()) for i, ids in token_ids.items()}
    assert set(map(tuple, queries.encoded_documents(spark, folder).collect())) == expected


def test_near_duplicate_groups(spark, folder):
    prints = {}
    for i, (text, _) in TEXTS.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[at:at + 3]) for at in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        prints[i] = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3) for i in prints}
    rows = queries.near_duplicate_groups(spark, folder).collect()
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in rows} == {(i, f"{p:016x}", group[i]) for i, p in prints.items()}


def test_exact_duplicate_groups(spark, folder):
    same = defaultdict(list)
    for i, (text, _) in TEXTS.items():
        same[text or ""].append(i)
    expected = {(i, max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
                for text, ids in same.items() for i in ids}
    rows = queries.exact_duplicate_groups(spark, folder).select("doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()
    assert set(map(tuple, rows)) == expected and len(rows) == len(TEXTS)


def test_languages_are_learned_outside_the_held_out_fold(spark, folder):
    rows = {r.doc_id: r for r in queries.document_languages(spark, folder).collect()}
    assert {i: r.held_out for i, r in rows.items()} == {i: zlib.crc32(str(i).encode()) % 3 == 1 for i in TEXTS}
    assert {r.lang_pred for r in rows.values()} <= {"en", "de", "und"}
    assert all((r.lang_pred == "und") == (not re.search(r"[^\W\d_]", TEXTS[i][0] or "")) and 0 <= r.score <= 1 for i, r in rows.items())


def test_document_licenses(spark, folder):
    phrases = {"mit": "under the mit license", "apache-2": "apache license version 2", "cc-by-nc": "cc by nc"}
    rows = {r.doc_id: r for r in queries.document_licenses(spark, folder).collect()}
    assert rows.keys() == TEXTS.keys()
    for i, (text, _) in TEXTS.items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [(at, label) for label, phrase in phrases.items() for at in range(len(words))
                  if words[at:at + len(phrase.split())] == phrase.split()]
        starts, labels = [at for at, _ in places], {label for _, label in places}
        r = rows[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (
            len(words), len(places), min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted(labels)) and labels <= {x for x in r.labels.split(",") if x}
        assert r.labels == ",".join(sorted(set(r.labels.split(",")))) and 0 <= r.score <= 1


def test_nearest_vectors(spark, tmp_path):
    random = np.random.default_rng(3)
    vectors = {i: random.normal(0, 0.3, 12).round(1).tolist() for i in range(120)} | {7: None, 8: [float("nan")] * 12, 50: [0.1] * 12}
    spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    whole = {i: np.floor(256 * np.array(v, np.float32).astype(float)).astype(int) for i, v in vectors.items() if i not in (7, 8)}
    expected = set()
    for query in (0, 50, 100):
        scores = sorted((-int(whole[query] @ v), i) for i, v in whole.items() if i != query)[:5]
        expected |= {(query, rank, i, -score) for rank, (score, i) in enumerate(scores, 1)}
    rows = queries.nearest_vectors(spark, str(tmp_path)).select("query_id", "rank", "vec_id", "score").collect()
    assert set(map(tuple, rows)) == expected


def test_context_beats_frequencies_on_held_out_documents(spark):
    rows = queries.document_likelihoods(spark, data_dir("sf0.01")).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 7 == 2) for r in rows)
    held_out = [r for r in rows if r.held_out]
    assert len(held_out) > 100
    assert sum(r.score for r in held_out) > 0.97 * sum(r.base_score for r in held_out)
