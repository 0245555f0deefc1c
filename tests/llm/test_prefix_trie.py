import random
from collections import defaultdict
from hashlib import sha256

from delayscope.llm import list_ranking
from delayscope.llm.list_ranking import rank_list
from delayscope.llm.prefix_trie import prefix_trie


def brute_force(conversations):
    """Every node of the trie with its totals, from a mapping of ids to lists of (role, text)."""
    members = defaultdict(list)
    for i, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(i)
    out = []
    for node, ids in members.items():
        below = [n for n in members if n[: len(node)] == node]
        inner = {n[:-1] for n in members if n}
        ends = ",".join(str(i) for i in ids if len(conversations[i]) == len(node))
        out.append((ids[0], len(node), members[node[:-1]][0] if node else None, len(ids),
                    sum(len(n) == len(node) + 1 for n in below), sum(n not in inner for n in below),
                    sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n), sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def made_up_conversations():
    """Made-up turns: shared openings, whole copies, one long conversation and one without turns."""
    rng = random.Random(4)
    said = [("user", "hi"), ("assistant", "hé 𝄞"), ("user", ""), ("", "hi"), ("userh", "i")]
    rows = {k: [rng.choice(said) for _ in range(rng.randrange(0, 6))] for k in range(120)}
    rows |= {200 + k: said[:3] for k in range(60)}
    return rows | {300: said[:1] * 150, -5: [("user", "hi")]}


def test_trie_equals_brute_force(spark, monkeypatch):
    conversations = made_up_conversations()
    rows = [(i, k or None, r or None, t or None, 1) for i, turns in conversations.items() for k, (r, t) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "x", 1)], "conv_id long, turn long, role string, text string, p int")
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    for short in (1 << 16, 50):
        monkeypatch.setattr(list_ranking, "_SHORT", short)
        assert sorted(map(tuple, prefix_trie(turns, ids).collect()), key=str) == brute_force(conversations)


def test_no_conversations_and_no_turns(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie(turns).collect() == []
    only = prefix_trie(turns, spark.createDataFrame([(7,), (7,), (3,)], "conv_id long")).collect()
    assert [tuple(r) for r in only] == [(3, 0, None, 2, 0, 1, 0, sha256(b"3,7").hexdigest())]


def test_places_of_a_shuffled_list(spark, monkeypatch):
    monkeypatch.setattr(list_ranking, "_SHORT", 20)
    items = random.Random(2).sample(range(10**12), 3000)
    links = list(zip(items, [None, *items]))
    random.Random(3).shuffle(links)
    got = rank_list(spark.createDataFrame(links, "item long, before long")).collect()
    assert {r.item: r.place for r in got} == {item: k for k, item in enumerate(items)}
