"""Operators on small document tables against plain versions of the same task."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from costgrid.llm import exact_dedup, language, language_model, licenses, line_dedup, mixing, packing, simhash, token_files
from costgrid.llm.gated_model import GatedModel
from costgrid.llm.tokens import WordEncoder, default_tokenizer, encoder

from .conftest import ODD


def reference_ids(text):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(default_tokenizer()).encode(text or "", add_special_tokens=False).ids


@settings(max_examples=150, deadline=None)
@given(st.text(alphabet=st.one_of(st.sampled_from("aBé'sT ll'd.,7\n\t\x1c ßİKΣ<|>"), st.characters(codec="utf-8")), max_size=40))
def test_ids_equal_those_of_the_tokenizer(text):
    assert np.frombuffer(encoder(default_tokenizer()).encode(text), "<u4").tolist() == reference_ids(text)


def test_packing_keeps_every_token_and_leaves_no_gap(odd):
    pieces = packing.encode_pieces(odd, default_tokenizer(), capacity=64)
    packed = packing.pack_pieces(pieces, capacity=64)
    rows = packed.collect()
    texts = Counter()
    by_document = {}
    for r in sorted(rows, key=lambda r: (r.doc_id is None, r.doc_id, r.piece)):
        by_document.setdefault(r.doc_id, []).append(r)
    for doc_id, text, *_ in ODD:
        texts[doc_id] += len(reference_ids(text)) + 1
    assert {d: sum(r.length for r in rs) for d, rs in by_document.items()} == dict(texts)
    assert np.frombuffer(b"".join(r.token_ids for r in by_document[9]), "<u4").tolist() == reference_ids(ODD[10][1]) + [0]
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        ends = 0
        for offset, length in sorted(parts):
            assert offset == ends
            ends += length
        assert ends <= 64
    joined = packing.join_sequences(packed).collect()
    assert sum(len(s.token_ids) for s in joined) == 4 * sum(r.length for r in rows)


def test_words_of_latin_letters_go_straight_to_the_model(monkeypatch):
    words, text = WordEncoder(default_tokenizer()), "größe naïve façades ÿß"
    monkeypatch.setattr(words._words, "tokenizer", None)
    assert np.frombuffer(words.encode(text), "<u4").tolist() == reference_ids(text)


def test_open_sequences_close_the_fullest_first():
    sequences = packing.OpenSequences(capacity=10, limit=2)
    assert [sequences.place(n) for n in (7, 5, 6, 4, 5)] == [(0, 0), (1, 0), (2, 0), (2, 6), (1, 5)]


@pytest.mark.parametrize("width", [1, 7, 16, 17, 32])
def test_bit_packing_round_trip_and_random_access(width):
    ids = np.random.default_rng(width).integers(0, 1 << width, 1003).astype("<u4")
    packed = token_files.pack_ids(ids, width)
    assert len(packed) == math.ceil(1003 * width / 8)
    for start, count in ((0, 1003), (5, 17), (1002, 1), (3, 0)):
        assert token_files.unpack_ids(packed, width, start, count).tolist() == ids[start:start + count].tolist()


def test_token_files_hold_documents_in_order(spark, odd, documents, scratch_dir):
    token_files.write_token_files(odd, default_tokenizer(), scratch_dir + "/ids", block_ids=100)
    rows = sorted(token_files.read_token_files(spark, scratch_dir + "/ids").collect(), key=lambda r: r.start)
    start = 0
    for r, (doc_id, text, *_) in zip(rows, sorted(ODD, key=lambda r: (r[0] is not None, r[0])), strict=True):
        ids = reference_ids(text) + [1]
        assert (r.doc_id, r.start, r.n_tokens) == (doc_id, start, len(ids))
        assert np.frombuffer(r.token_ids, "<u4").tolist() == ids
        start += len(ids)
    token_files.write_token_files(documents([]), default_tokenizer(), scratch_dir + "/none")
    assert token_files.read_token_files(spark, scratch_dir + "/none").count() == 0


def test_exact_duplicates_match_grouping_by_text(odd, documents):
    copies = [(100 + i, "copy", "en", "a") for i in range(300)]  # one text fills several ranges
    rows = exact_dedup.exact_duplicates(odd.union(documents(copies))).collect()
    groups = {}
    for doc_id, text, *_ in ODD + copies:
        groups.setdefault(text or "", []).append(doc_id)
    expected = Counter()
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        expected.update((i, keep, len(ids), hashlib.sha256(text.encode()).hexdigest()) for i in ids)
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in rows) == expected
    kept = Counter(r.text_sha256 for r in rows if r.kept)
    assert set(kept.values()) == {1} and len(kept) == len(groups)
    assert all(r.doc_id == r.keep_id for r in rows if r.kept)
    left = exact_dedup.keep_one_per_text(odd.union(documents(copies)))
    assert left.columns == odd.columns and left.count() == len(groups)


def plain_fingerprint(text):
    words = [w for w in re.split("[ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_follow_chains_of_close_fingerprints(spark, odd):
    rows = simhash.near_duplicates(odd).collect()
    assert Counter(r.fingerprint % 2**64 for r in rows) == Counter(plain_fingerprint(t) for _, t, *_ in ODD)
    assert {r.component_id for r in rows if r.doc_id in (0, 1, 2)} == {0}
    kept = simhash.keep_one_per_group(odd)
    assert kept.columns == odd.columns and kept.count() == len({r.component_id for r in rows})


def test_unlike_texts_stay_whatever_their_ids(documents):
    texts = ["the cat sat on the mat", "der hund lief durch den garten", "one two three four five", "red green blue"]
    rows = documents([(i, t, None, None) for i, t in zip((None, None, 1, 1), texts)])
    assert sorted(r.text for r in simhash.keep_one_per_group(rows.union(rows)).collect()) == sorted(texts)


@pytest.mark.parametrize("seed", [1, 2])
def test_fingerprint_links_equal_all_pairs(spark, seed):
    random = np.random.default_rng(seed)
    bases = random.integers(-2**63, 2**63 - 1, 40)
    values = {int(b) for b in bases}
    for b in bases:
        for _ in range(4):
            near = int(b) % 2**64
            for bit in random.choice(64, random.integers(1, 6), replace=False):
                near ^= 1 << int(bit)
            values.add(near - 2**64 if near >= 2**63 else near)
    found = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in values], "fingerprint long")).collect()
    expected = {frozenset((a, b)) for a in values for b in values if a < b and ((a ^ b) % 2**64).bit_count() <= 3}
    assert {frozenset(r) for r in found} == expected


def test_components_of_a_long_chain(spark):
    from costgrid.llm.components import connected_components

    links = spark.createDataFrame([(i, i + 1) for i in range(-40, 40)] + [(100, 101)], "a long, b long")
    assert {tuple(r) for r in connected_components(links).collect()} == {
        *((i, -40) for i in range(-40, 41)), (100, 100), (101, 100)}


def test_language_of_unseen_texts(odd, documents):
    dictionaries = language.learn_dictionaries(odd)
    assert list(dictionaries) == ["en", "de"]
    texts = ["The dog and the cat went out.", "die maus und der hund", None, "12 !", ""]
    asked = documents([(i, t, None, None) for i, t in enumerate(texts)])
    found = asked.select("doc_id", language.identify_language(asked["text"], dictionaries).alias("found")).orderBy("doc_id").collect()
    assert [r.found.language for r in found] == ["en", "de", "und", "und", "und"]
    assert [r.found.accepted for r in found] == [True, True, False, False, False]
    assert all(0 <= r.found.score <= 1 for r in found)
    none = language.learn_dictionaries(documents([]))
    assert none == {} and odd.select(language.identify_language(odd["text"], none).language).distinct().count() == 1


def test_mixture_reaches_the_target_shares(spark, documents):
    rows = [(i, "word", "en", "big" if i % 10 else None) for i in range(20_000)]
    mixed = mixing.mix_sources(documents(rows), {"big": 1.0, None: 1.0})
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert counts["big"] == pytest.approx(10_000, rel=0.05) and counts[None] == pytest.approx(10_000, rel=0.05)
    per_document = Counter(r.doc_id for r in mixed.where("source is null").select("doc_id").collect())
    assert np.var([per_document.get(i, 0) for i in range(0, 20_000, 10)]) == pytest.approx(5, rel=0.15)  # Poisson, mean 5
    assert mixing.mix_sources(documents([])).count() == 0


def test_texts_without_ids_are_drawn_apart(documents):
    mixed = mixing.mix_sources(documents([(None, f"word {i}", "en", "a") for i in range(1000)]))
    assert len({r["count"] for r in mixed.groupBy("text").count().collect()}) > 2


def test_license_phrases_and_changed_notices(documents):
    notice = licenses.NOTICES[0].text.split()
    changed = " ".join(notice[:9] + ["really"] + notice[9:])
    texts = [None, "", "cc by", "Under the MIT-License, under the mit license!", f"intro {changed} end",
             "CC BY NC cc by nc by nc", "under the mit lİcense worK"]
    rows = licenses.scan_licenses(documents([(i, t, None, None) for i, t in enumerate(texts)])).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_phrases, r.first_word, r.last_word) for r in rows] == [
        (0, 0, None, None), (0, 0, None, None), (2, 0, None, None), (8, 2, 0, 4), (len(notice) + 3, 0, None, None),
        (8, 2, 0, 3), (5, 0, None, None)]
    assert [r.labels for r in rows] == [[], [], [], ["mit"], ["mit"], ["cc-by-nc"], []]
    assert all(0 <= r.score <= 1 for r in rows)


def plain_chunks(text, cuts=6):
    """(start, end) of every chunk of two or more lines in any cut."""
    def signed(value):
        return value - 2**64 if value >= 2**63 else value

    lines = text.split("\n")
    hashes = [xxhash.xxh64_digest(line.encode(), 42)[::-1] for line in lines]
    found = set()
    for cut in range(cuts):
        seed, start = xxhash.xxh64_intdigest(cut.to_bytes(4, "little"), 42), 0
        for end in range(1, len(lines) + 1):
            if end == len(lines) or end > 1 and signed(
                    xxhash.xxh64_intdigest(hashes[end - 1], xxhash.xxh64_intdigest(hashes[end - 2], seed))) % 3 == 0:
                found.add((start, end))
                start = end
    return sorted((s, e) for s, e in found if e - s > 1)


def long_runs(lines):
    """(start, end) of every run of lines with over 50 words."""
    return [(s, e) for s in range(len(lines)) for e in range(s + 1, len(lines) + 1) if len(" ".join(lines[s:e]).split()) > 50]


def test_repeated_passages_stay_once(odd, documents):
    passages = [[f"shared line {i} of {n}" for i in range(n)] for n in (3, 4, 5, 6, 30)]
    texts = ["\n".join([f"own start {i}", *passage, f"own end {i}"]) for i in range(5) for passage in passages]
    single, uneven = " ".join(f"word{i}" for i in range(51)), [" ".join([f"part{i}"] * n) for i, n in enumerate((3, 40, 1, 9))]
    texts += [f"before {i}\n{single}\nbetween {i}\n" + "\n".join(uneven) + f"\nafter {i}" for i in range(3)]
    texts += ["\n".join(passages[-1] * 2), "a\n\n", "a\n\n"]
    rows = line_dedup.drop_repeated_passages(odd.union(documents([(50 + i, t, "en", "a") for i, t in enumerate(texts)])))
    found = {r.doc_id: r for r in rows.collect() if r.doc_id is not None and r.doc_id >= 50}
    seen, removed = set(), 0
    for i, text in enumerate(texts):
        lines, gone = text.split("\n"), set()
        for start, end in sorted({*plain_chunks(text), *long_runs(lines)}):
            if (chunk := tuple(lines[start:end])) in seen:
                gone.update(range(start, end))
            seen.add(chunk)
        assert found[50 + i].text == "\n".join(line for at, line in enumerate(lines) if at not in gone)
        assert found[50 + i].removed_lines == len(gone)
        removed += len(gone)
    assert removed > 0.8 * 4 * sum(map(len, passages))
    assert {line for p in passages for line in p} <= {line for r in found.values() for line in r.text.split("\n")}
    others = rows.where("doc_id is null or doc_id < 50").select(*odd.columns)
    assert Counter(map(tuple, others.collect())) == Counter(map(tuple, odd.collect()))
    assert line_dedup.drop_repeated_passages(documents([])).count() == 0


def test_repeated_passages_carry_their_text_once(documents, monkeypatch):
    kept, written = [], line_dedup.written
    monkeypatch.setattr(line_dedup, "written", lambda df, name: kept.append((name, df.columns)) or written(df, name))
    first, second = "oak desk, 2 lamp", "czzwlsxoic!6GF6f"  # made up for the test: different lines of equal hash
    assert xxhash.xxh64_digest(first.encode(), 42) == xxhash.xxh64_digest(second.encode(), 42)
    rows = documents([(i, f"{line}\nand one more", "en", "a") for i, line in enumerate((first, second, second, first))])
    assert [r.removed_lines for r in line_dedup.drop_repeated_passages(rows).orderBy("doc_id").collect()] == [0, 0, 2, 2]
    assert [name for name, columns in kept if "chunk" in columns] == ["repeated-chunks"]


def test_likelihoods_match_plain_counts(odd, documents):
    from pyspark.sql import functions as F

    scored = language_model.score_documents(odd.withColumn("held_out", F.col("doc_id") == 5), frequent=12, modelled=4, share=1.0)
    counts = Counter(w for i, t, *_ in ODD if i != 5 for w in language_model.tokens(t))
    total, distinct = sum(counts.values()), len(counts)
    expected = Counter()
    for i, t, *_ in ODD:
        words = language_model.tokens(t)
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in words)
        expected[i, i == 5, len(words), sum(counts[w] > 0 for w in words), total, round(base, 6)] += 1
    rows = scored.collect()
    assert Counter((r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in rows) == expected
    assert all(r.score < 0 for r in rows)
    assert language_model.score_documents(documents([]).withColumn("held_out", F.lit(True))).count() == 0


def test_recurrent_model_learns_from_every_document(documents):
    words = [b"", *[b"w%d" % i for i in range(40)]]
    model = GatedModel(np.full(len(words), 4000), 1)
    before = model.weights["input"][1:len(words)].copy()
    rows = documents([(i, f"{word.decode()} " * 4000, None, None) for i, word in enumerate(words[1:])])
    after = language_model.train_model(rows, words, model).weights["input"][1:len(words)]
    assert (before != after).any(axis=1).all()


def test_rare_languages_and_missing_ids_are_learned(documents):
    # Invented languages: each repeats words of its own.
    rows = [(None, f"lang{chr(97 + i // 26)}{chr(97 + i % 26)} " * 30, f"l{i:03}", "a") for i in range(230) for _ in range(2)]
    dictionaries = language.learn_dictionaries(documents(rows))
    assert len(dictionaries) == 230 and all(dictionaries.values())
    found = documents([(1, "langhv langhv langhv", None, None)])
    assert found.select(language.identify_language(found["text"], dictionaries).language.alias("l")).first().l == "l203"


@pytest.mark.parametrize("rate", [0.2, 9.0, 1e6])
def test_repeats_follow_the_poisson_distribution(spark, rate):
    from pyspark.sql import functions as F

    found = spark.range(1).select(mixing.poisson_cdf(F.lit(rate)).alias("x")).first().x
    total = 0.0
    for k, chance in enumerate(found.cdf, found.first):
        total += math.exp(k * math.log(rate) - rate - math.lgamma(k + 1))
        assert chance == pytest.approx(total, abs=1e-8)
    assert total == pytest.approx(1, abs=1e-8) and len(found.cdf) < 25_000
