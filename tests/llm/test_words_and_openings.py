"""Spelling variants, conversation openings and joined encodings against plain versions."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from costgrid.llm import bpe, prefix_trie, spelling
from costgrid.llm.tokens import default_tokenizer

from .conftest import ODD
from .test_documents import reference_ids


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(a == b[:i] + b[i + 1:] for i in range(len(b)))


def plain_variants(texts, min_length=6, min_count=5, ratio=5):
    found = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    counts = {w: n for w, n in found.items() if len(w) >= min_length and n >= min_count}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= ratio * counts[word]:
            forms[word] = best

    def root(word):
        return root(forms[word]) if word in forms else word

    return {(w, forms.get(w), root(w), n, len(near[w]), counts.get(forms.get(w))) for w, n in counts.items()}


def test_variants_equal_a_comparison_of_all_words(odd, documents):
    pick = random.Random(2)
    words = {"".join(pick.choices("abé", k=pick.randrange(6, 10))) for _ in range(250)} | {"x" * 300, "x" * 299}
    texts = [" ".join(pick.choices(sorted(words), weights=[5 ** pick.randrange(5) for _ in words], k=2000)) for _ in range(4)]
    texts += ["colour " * 5, "color's COLOURS, " * 30, "colours " * 200, ("x" * 300 + " " + "x" * 299 + "\n") * 6]
    found = spelling.group_variants(odd.union(documents([(i, t, None, None) for i, t in enumerate(texts)])))
    rows = {tuple(r) for r in found.collect()}
    assert rows == plain_variants([t for _, t, *_ in ODD] + texts)
    assert ("colour", None, "colour", 5, 0, None) not in rows and any(r[1] for r in rows)
    assert spelling.group_variants(documents([])).count() == 0


def test_small_tiles_find_the_same_words(spark):
    pick = random.Random(3)
    words = sorted({"same" + "".join(pick.choices("ab", k=pick.randrange(2, 8))) for _ in range(300)})
    table = spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n long")
    found = {r.word: (r.n_near, r.best) for r in spelling.near_words(table, tile=8).collect()}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    assert found == {w: (len(v), max(v, key=words.index)) for w, v in near.items() if v}


def plain_trie(conversations):
    """Every opening as a tuple of turns, with what the trie says about it."""
    members, children = defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
            if depth:
                children[turns[:depth - 1]].add(turns[:depth])
    out = set()
    for opening, ids in members.items():
        below = [o for o in members if o[:len(opening)] == opening]
        ends = sorted(i for i in ids if len(conversations[i]) == len(opening))
        out.add((min(ids), len(opening), min(members[opening[:-1]]) if opening else None, len(ids), len(children[opening]),
                 sum(not children[o] for o in below), sum((len(members[o]) - 1) * len(o[-1][1]) for o in below if o),
                 hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return out


@pytest.mark.parametrize("block_turns", [1, 40, 1 << 18])
def test_trie_equals_grouping_by_every_opening(spark, block_turns):
    pick = random.Random(block_turns)
    # Invented turns: many copies of one conversation, missing roles and texts, one long conversation.
    turns = [("user", "hello"), ("user", None), (None, ""), ("assistant", "hëllo"), ("use", "rhello")]
    rows = [(c, t, *pick.choice(turns)) for c in range(3000, 3300) for t in range(pick.randrange(1, 5))]
    rows += [(c, None if t == 0 else t, "user", "again" * t) for c in range(-5, 400) for t in range(3)]
    rows += [(9000, t, "user", str(t % 7)) for t in range(500)] + [(None, 1, "user", "lost")]
    conversations = {c: () for c in (*range(-5, 400), *range(3000, 3300), 9000, 9001, 9002)}
    for c, _, role, text in sorted((r for r in rows if r[0] is not None), key=lambda r: (r[0], r[1] is not None, r[1])):
        conversations[c] += ((role or "", text or ""),)
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    members = spark.createDataFrame([(9001,), (9002,), (None,)], "conv_id long")
    found = prefix_trie.prefix_trie(table, members, block_turns).collect()
    assert {tuple(r) for r in found} == plain_trie(conversations) and len(found) == len({tuple(r) for r in found})
    if block_turns == 1:
        assert prefix_trie.prefix_trie(table.limit(0)).count() == 0


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.one_of(st.sampled_from("aaabtheinLl'! 1é\ń"), st.characters(codec="utf-8")), max_size=60),
       st.integers(2, 9))
def test_joined_parts_equal_the_whole(text, longest):
    encode = bpe.part_encoder(default_tokenizer())
    text = text + "<|endoftext|>" * (longest == 2) + text[:5]
    parts = [encode.encode(part) for part in bpe.halves(encode.signs(text), longest)]
    assert encode.join_all(parts).tolist() == reference_ids(text)


def test_texts_are_encoded_and_decoded_whole(odd, documents):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(default_tokenizer())
    unsplit = "".join(random.Random(1).choices("theraionsd", k=50_000))
    rows = odd.union(documents([(20, unsplit, None, None), (20, unsplit, None, None)]))
    encoded = bpe.encode_texts(rows, default_tokenizer(), part_length=4096)
    found = Counter((r.doc_id, r.token_ids and bytes(r.token_ids) or b"", r.text)
                    for r in bpe.decode_texts(encoded, default_tokenizer()).collect())
    expected = Counter()
    for doc_id, text in [*[r[:2] for r in ODD], (20, unsplit), (20, unsplit)]:
        ids = reference_ids(text)
        expected[doc_id, np.array(ids, "<u4").tobytes(), tokenizer.decode(ids, skip_special_tokens=False)] += 1
    assert found == expected
    assert bpe.encode_texts(documents([]), default_tokenizer()).count() == 0
