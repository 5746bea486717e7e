"""The conversation trie against a plain dictionary of prefixes, on made-up chats."""

import hashlib
import random
import re
import zlib
from collections import defaultdict

import pytest

from platewise.llm import conversation_trie
from platewise.llm.queries import branched_conversations


def plain_trie(rows):
    """Nodes by dictionary; turns are ordered by number, a null first."""
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    chats = {c: tuple((r, t) for _, _, r, t in sorted(ts)) for c, ts in turns.items()}
    members, ends = defaultdict(list), defaultdict(list)
    for conv in sorted(chats):
        shared = zlib.crc32(str(conv).encode()) % 4
        chat = chats.get(conv - conv % 20, ())[:shared] + chats[conv][shared:]
        ends[chat].append(conv)
        for d in range(len(chat) + 1):
            members[chat[:d]].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def below(node):
        found = [below(c) for c in children[node]]
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        return sum(x for x, _ in found) or 1, sum(y for _, y in found) + (len(members[node]) - 1) * words

    return [(m[0], len(n), members[n[:-1]][0] if n else None, len(m), len(children[n]), *below(n),
                   hashlib.sha256(",".join(map(str, ends[n])).encode()).hexdigest()) for n, m in members.items()]


@pytest.fixture(scope="module")
def chats():
    """Invented chats: some share turns, some are equal, one is long, some have null or empty parts."""
    draw = random.Random(2)
    say = ["yes", "no  way", "tell me\tmore", "", None, "é ü"]
    rows = [(c, t, draw.choice(["user", "bot"]), draw.choice(say)) for c in range(150) for t in range(draw.randint(1, 7))]
    rows += [(c, t, "user", f"step {t}") for c in range(200, 260) for t in range(30 + c % 3)]
    rows += [(c, t, "user", "same") for c in range(70_000, 70_040) for t in range(5)]
    rows += [(300, t, None, "long") for t in range(500)]
    return [*rows, (301, None, "user", "first"), (301, 0, "user", "second"), (301, 0, "user", "second"), (-45, 0, "user", "yes")]


@pytest.mark.parametrize("limit", [200, 3000, 1 << 20])
def test_equals_a_plain_trie_however_often_containers_burst(spark, chats, limit, monkeypatch):
    monkeypatch.setattr(conversation_trie, "CONTAINER_BYTES", limit)
    table = spark.createDataFrame([(*r, 1) for r in chats], "conv_id long, turn long, role string, text string, path long")
    nodes = conversation_trie.build(branched_conversations(conversation_trie.turn_ids(table)))
    key = lambda r: tuple((x is not None, x) for x in r)
    assert sorted(map(tuple, nodes.collect()), key=key) == sorted(plain_trie(chats), key=key)


def test_no_conversations_have_no_nodes(spark):
    table = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_trie.build(conversation_trie.turn_ids(table)).count() == 0
