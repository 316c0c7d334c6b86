"""The conversation trie, token counts and token alignment against plain versions
of them. Turns and texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import defaultdict
from itertools import accumulate

import pytest
import sentencepiece
from tokenizers import Tokenizer

from quarry.llm import list_ranking
from quarry.llm.list_ranking import list_sums
from quarry.llm.prefix_trie import prefix_trie, turns
from quarry.llm.token_alignment import aligned_tokens
from quarry.llm.token_counts import TokenCounter, token_counts

BITS = ["the", " of", "'re", "'", "  ", "\n", " \n", "   ", "<|endoftext|>", "<|endof", "<s>", "é", "日本", "12", "!!", " ?",
        "\t", " ", "　", "xxxxx", " word", "can't", "😀", "<0x0A>", "\x85", "\x00"]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def odd_texts(seed: int, n: int, longest: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices(BITS, k=draw.randint(0, longest))) for _ in range(n)]


@pytest.fixture
def short_walk(monkeypatch):
    """Makes short lists go through several rounds."""
    monkeypatch.setattr(list_ranking, "WALKED", 20)


def test_list_sums(spark, short_walk):
    order = random.Random(3).sample(range(10_000), 150)
    rows = [(a, b, a % 7, 1) for a, b in zip(order, [*order[1:], None])]
    got = {r.id: (r.w, r.one) for r in list_sums(spark.createDataFrame(rows, "id long, next long, w long, one long"), ["w", "one"]).collect()}
    assert got == {a: (sum(x % 7 for x in order[i:]), len(order) - i) for i, a in enumerate(order)}


def plain_trie(conversations: dict[int, tuple]) -> dict[tuple[int, int], tuple]:
    members, below = defaultdict(list), defaultdict(list)
    for key, said in sorted(conversations.items()):
        for depth in range(len(said) + 1):
            members[said[:depth]].append(key)
    for node in members:
        for depth in range(len(node) + 1):
            below[node[:depth]].append(node)
    children = defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    saved = {node: (len(keys) - 1) * len(node[-1][1].encode()) if node else 0 for node, keys in members.items()}
    return {(keys[0], len(node)): (
        members[node[:-1]][0] if node else None, len(keys), children[node], sum(not children[x] for x in below[node]), sum(saved[x] for x in below[node]),
        hashlib.sha256(",".join(str(k) for k in keys if len(conversations[k]) == len(node)).encode()).hexdigest()) for node, keys in members.items()}


def test_trie_matches_plain_version(spark, short_walk):
    draw = random.Random(5)
    conversations = {key: tuple((draw.choice(["user", ""]), draw.choice(["é", "b" * 40, ""])) for _ in range(draw.randint(1, 5))) for key in range(0, 4000, 50)}
    conversations |= {key: (("user", "hello"), ("assistant", str(key // 3))) for key in range(20_001, 20_060)}  # one common beginning
    conversations |= {key: (("user", "step"),) * (key - 30_000) for key in range(30_001, 30_025)}  # each goes on from the one before
    rows = [(key, n or None, role or None, text or None, 0) for key, said in conversations.items() for n, (role, text) in enumerate(said)]
    rows.append((None, 1, "user", "belongs to no conversation", 0))
    draw.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth int")
    nodes = prefix_trie(turns(table)).collect()
    assert {(r.conv_id, r.depth): tuple(r)[2:8] for r in nodes} == plain_trie(conversations)
    assert sorted(x for r in nodes for x in (r.entered, r.left)) == list(range(2 * len(nodes)))
    places = {(r.conv_id, r.depth): (r.entered, r.left) for r in nodes}
    for r in nodes:
        if r.depth:
            above = places.get((r.parent_conv_id, r.depth - 1))
            assert above[0] < r.entered < r.left < above[1]


def test_trie_of_nothing(spark):
    assert prefix_trie(turns(spark.createDataFrame([], "conv_id long, turn int, role string, text string"))).count() == 0


def test_spliced_counts_equal_whole_counts():
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        counter = TokenCounter(file.read(), chunk=60, overlap=24)
    texts = [*odd_texts(1, 1500, 120), "x" * 5000 + " a b " + "y" * 3000 + "\n\n" * 300]
    assert [counter.count(x) for x in texts] == [len(counter.tokenizer.encode(x, add_special_tokens=False)) for x in texts]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_counts(spark, name):
    texts = [None, "", *odd_texts(2, 60, 60), "a b\n" * 30_000, "z" * 70_000]
    table = spark.createDataFrame([(i // 2, x, 7) for i, x in enumerate(texts)], "doc_id int, text string, n_tokens int")
    plain = Tokenizer.from_file(tokenizer_file(name))
    expected = sorted((i // 2, len((x or "").encode()), n := len(plain.encode(x or "", add_special_tokens=False)), n > 1024) for i, x in enumerate(texts))
    assert sorted(map(tuple, token_counts(table, tokenizer_file(name)).collect())) == expected
    assert token_counts(table.where("false"), tokenizer_file(name)).count() == 0


def test_alignment_matches_plain_version(spark):
    texts = [None, "", *odd_texts(3, 150, 12), "The same words again. " * 4000, "A few words, and a few more words."]
    table = spark.createDataFrame([(i, x, "clash") for i, x in enumerate(texts)], "doc_id long, text string, pairs string")
    paths = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    first, second = Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    first.encode_special_tokens = True
    letters = {c: b for b, c in zip([*range(33, 127), *range(161, 173), *range(174, 256)], map(chr, [*range(33, 127), *range(161, 173), *range(174, 256)]))}
    letters |= {chr(256 + i): b for i, b in enumerate([*range(33), *range(127, 161), 173])}
    results, links, counts = {}, {}, defaultdict(int)
    for i, text in enumerate(texts):
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        a_bytes = [bytes(letters[c] for c in first.id_to_token(x)) for x in a]
        b_bytes = [bytes([int(second.id_to_piece(x)[3:5], 16)]) if second.is_byte(x) else second.id_to_piece(x).replace("▁", " ").encode() for x in b]
        if not text or b"".join(a_bytes) != (" " + text).encode() or b"".join(b_bytes) != (" " + text).encode():
            results[i], links[i] = (0, 0, 0, ""), []
            continue
        a_ends, b_ends = ({end: k for k, end in enumerate(accumulate(map(len, x)), 1)} for x in (a_bytes, b_bytes))
        shared = sorted(a_ends.keys() & b_ends.keys())
        groups = [",".join(map(str, a[a_ends.get(low, 0):a_ends[high]])) + "|" + ",".join(map(str, b[b_ends.get(low, 0):b_ends[high]]))
                  for low, high in zip([0, *shared], shared)]
        links[i] = [(a[a_ends[end] - 1], b[b_ends[end] - 1]) for end in shared]
        results[i] = len(a), len(b), len(groups), hashlib.sha256(";".join(groups).encode()).hexdigest()
        for pair in links[i]:
            counts[pair] += 1
    highest = defaultdict(int)
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    got = {r.doc_id: r for r in aligned_tokens(table, *paths).collect()}
    assert len(got) == len(texts)
    for i, r in got.items():
        assert (r.n_a, r.n_b, r.n_groups, r.groups_sha256) == results[i]
        assert (r.n_links, r.n_best, r.count_sum) == (len(links[i]), sum(counts[p] == highest[p[1]] for p in links[i]), sum(counts[p] for p in links[i]))
    assert aligned_tokens(table.where("false"), *paths).count() == 0
