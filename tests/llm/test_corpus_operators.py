"""Operators that compare documents with each other. All texts are made up for the tests."""

import collections
import itertools
import random
import re
import types

import numpy as np
import pyarrow as pa

from recflow.llm.chat import ROLES, START, RepairCosts, _moves, format_chats
from recflow.llm.exact_dedup import equal_texts
from recflow.llm.line_dedup import _sign, repeated_lines, without_repeated_lines
from recflow.llm.mixing import mix_documents, mix_plan, source_targets
from recflow.llm.near_dedup import duplicate_groups, one_per_group

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def documents(spark, texts, sources=None):
    """Documents with further columns whose names operators use themselves."""
    sources = sources or ["s"] * len(texts)
    return spark.createDataFrame([(i, t, s, "x", 1, 2) for i, (t, s) in enumerate(zip(texts, sources))],
                                 "doc_id long, text string, source string, doc string, size int, node int")


def ngrams(text, size):
    words = WORD.findall(text or "")
    return frozenset(tuple(words[i:i + size]) for i in range(max(len(words) - size + 1, 1))) if words else None


def alike(a, b, percent):
    return bool(a and b) and 100 * len(a & b) >= percent * len(a | b)


def edited_copies(rng, count):
    words = [f"w{i}" for i in range(30)]
    seeds = [[rng.choice(words) for _ in range(rng.choice([1, 2, 6, 30, 60]))] for _ in range(40)]
    for _ in range(count):
        text = list(rng.choice(seeds))
        for _ in range(rng.randint(0, 2)):
            text[rng.randrange(len(text))] = rng.choice(words)
        yield " ".join(text)


def test_near_duplicates_match_all_pairs(spark):
    texts = [None, "", " \n", *edited_copies(random.Random(2), 300)]
    sets, root = [ngrams(t, 3) for t in texts], list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if alike(sets[a], sets[b], 80) and root[a] != root[b]:
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    rows = documents(spark, texts)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in duplicate_groups(rows, words=3).collect()}
    assert got == {n: (len(sets[n] or ()), root[n]) for n in range(len(texts))}
    assert {r.doc_id for r in one_per_group(rows, words=3).collect()} == set(root)
    assert duplicate_groups(rows.limit(0)).count() == 0


def test_near_duplicates_with_null_and_repeated_ids(spark):
    words = [f"w{i}" for i in range(40)]
    base, other, alone = " ".join(words), " ".join(words[::-1]), " ".join(f"v{i}" for i in range(40))
    # Between 0.67 and 0.8 similar to ``base``: not linked, however often ``base`` is there.
    part = " ".join(words[:33] + [f"u{i}" for i in range(3)])
    rows = spark.createDataFrame([(5, base), (5, base), (7, part), (None, other), (None, other + " x"),
                                  (None, alone), (9, alone)], "doc_id long, text string")
    got = sorted(((r.doc_id, r.component_id) for r in duplicate_groups(rows, words=3).collect()), key=str)
    assert got == sorted([(5, 5), (5, 5), (7, 7), (None, None), (None, None), (None, None), (9, None)], key=str)
    kept = sorted(((r.doc_id, r.text[:2]) for r in one_per_group(rows, words=3).collect()), key=str)
    assert kept == sorted([(5, "w0"), (7, "w0"), (None, "w3"), (None, "v0")], key=str)


def test_repeated_lines_match_all_pairs(spark):
    rng = random.Random(3)
    lines = list(edited_copies(rng, 250))
    texts = [None, "", *("\n".join(rng.sample(lines, rng.randint(0, 4)) + [" "]) for _ in range(120))]
    seen, expected = [], collections.defaultdict(list)
    for doc, text in enumerate(texts):
        for number, line in enumerate((text or "").split("\n")):
            tokens = ngrams(line, 3)
            if any(alike(tokens, other, 80) for other in seen):
                expected[doc].append(number)
            seen.append(tokens)
    rows = documents(spark, texts)
    assert {r.doc_id: r.removed for r in repeated_lines(rows, words=3).collect()} == expected
    left = {r.doc_id: r.text for r in without_repeated_lines(rows, words=3).collect()}
    for doc, text in enumerate(texts):
        kept = [line for n, line in enumerate((text or "").split("\n")) if n not in expected[doc]]
        if expected[doc] and not "".join(kept).strip():
            assert doc not in left
        else:
            assert (left[doc] or "") == "\n".join(kept)
    assert repeated_lines(rows.limit(0)).count() == 0


def test_lines_that_differ_in_one_word(spark):
    rng = random.Random(8)
    lines = []
    for size in [*range(8, 80, 3), 127, 129, 150, 300, 600, 1200]:
        line = [f"w{rng.randrange(10 ** 6)}" for _ in range(size)]
        apart = [f"x{n}{size}" if n % 4 == 0 else w for n, w in enumerate(line)]  # below the threshold
        lines += [line, [*line[:size // 2], f"new{size}", *line[size // 2 + 1:]], apart]
    for n in range(100):  # more lines at one token than are listed pair by pair
        lines.append([f"c{i}" for i in range(20)] + [f"d{n}"])
    sets, expected = [set(line) for line in lines], []
    for n, tokens in enumerate(sets):
        if any(alike(tokens, other, 80) for other in sets[:n]):
            expected.append(n)
    found = repeated_lines(documents(spark, [" ".join(line) for line in lines])).collect()
    assert sorted(r.doc_id for r in found) == expected


def test_repeated_lines_with_null_and_repeated_ids(spark):
    same = "a line that many documents have in common"
    rows = spark.createDataFrame(
        [(3, f"{same}\nonly here one two three"), (3, "first of its kind\nsecond of that sort"),
         (3, f"other words stand here\n{same}"), (None, f"quite unique text\n{same}"),
         (None, f"{same}\nmore text of another sort"), (8, "only here one two three\nlast")],
        "doc_id long, text string").coalesce(1)
    left = [line for r in without_repeated_lines(rows).collect() for line in r.text.split("\n")]
    assert sorted(left) == sorted({line for r in rows.collect() for line in r.text.split("\n")})


def test_equal_lines_meet_others_once():
    rows = pa.RecordBatch.from_pydict({"doc": list(range(50)), "id": list(range(50)),
                                       "text": ["the same line everywhere"] * 50})
    rarity = types.SimpleNamespace(value=np.zeros(1 << 18, np.uint8))
    dealt = pa.Table.from_batches(_sign(1, 80, rarity, 4)(iter([rows])))
    assert sum(map(len, dealt["docs"].to_pylist())) == 1
    assert sorted(sum(dealt["equal_docs"].to_pylist(), [])) == list(range(1, 50))


def test_equal_texts(spark):
    long = "x" * 3000
    texts = [None, "", " ", "a b", "ab ", "ab", long + "1", long + "2", long + " 1", "é", "é"]
    groups = collections.defaultdict(list)
    for n, text in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), n))
    expected = {n: (min(group)[1], len(group), min(group)[1] == n)
                for group in groups.values() for _, n in group}
    rows = documents(spark, texts)
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in equal_texts(rows).collect()}
    assert got == expected
    twice = equal_texts(rows.union(rows).where("doc_id = 3")).collect()
    assert sorted(r.kept for r in twice) == [False, True]
    assert equal_texts(rows.limit(0)).count() == 0


def test_mix_reaches_its_targets(spark):
    rng = random.Random(1)
    sources = [rng.choice(["big"] * 8 + ["a", "b", "é", "", None]) for _ in range(3000)]
    texts = [None if rng.random() < .01 else "w " * rng.randint(0, 40) for _ in sources]
    rows = documents(spark, texts, sources)
    plan = mix_plan(rows).collect()
    assert sorted(r.doc_id for r in plan) == list(range(len(texts)))
    total = sum(r["size"] for r in plan)
    by_source = {r.source: (r.target, r.source_size) for r in plan}
    assert abs(sum(t for t, _ in by_source.values()) - min(total, 3 * total)) < 1e-6 * total
    names = sorted((s for s in by_source if s is not None), key=lambda s: s.encode()) + [None]
    free = [by_source[s][0] / (1, 2, 3)[n % 3] for n, s in enumerate(names)
            if by_source[s][0] < 3 * by_source[s][1]]
    assert max(free) - min(free) < 1e-6 * total
    for source, (target, size) in by_source.items():
        taken = sum(r.copies * r["size"] for r in plan if r.source == source)
        assert target <= 3 * size + 1e-6
        assert abs(taken - target) <= 2 * 40
    assert max(r.copies for r in plan) <= 3
    assert sorted(map(tuple, plan), key=str) == sorted(map(tuple, mix_plan(rows).collect()), key=str)
    assert mix_documents(rows).count() == sum(r.copies for r in plan)
    assert mix_plan(rows.limit(0)).count() == 0


def shared_out(sizes, weights=(1, 2, 3), most=3):
    """Targets by sharing out all words again and again among the sources below their limit."""
    targets, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    while open_:
        level = (sum(sizes) - sum(t for n, t in enumerate(targets) if n not in open_)) / sum(weights[n % 3] for n in open_)
        full = {n for n in open_ if level * weights[n % 3] >= most * sizes[n]}
        for n in full or open_:
            targets[n] = float(most * sizes[n]) if full else level * weights[n % 3]
        open_ = open_ - full if full else set()
    return targets


def test_targets_when_sources_tie(spark):
    rng = random.Random(4)
    for sizes in [[10, 20, 30], [3, 6], [0, 0], [0, 5, 5], [7] * 9, [rng.choice([0, 1, 2, 40]) for _ in range(12)]]:
        sources = spark.createDataFrame([(f"s{n:02}", size) for n, size in enumerate(sizes)],
                                        "source string, source_size long")
        got = [r.target for r in sorted(source_targets(sources).collect())]
        assert np.allclose(got, shared_out(sizes)), sizes


def test_stages_keep_columns_named_like_their_own(spark):
    own = ["_row", "_kept", "_mix_copies", "copies", "removed", "_text", "doc", "root", "_removed", "a.b"]
    rows = [(n, f"word{n} and some more of text {n}\nmore{n}", "s", "en", *range(n, n + len(own))) for n in range(20)]
    table = spark.createDataFrame(rows, ["doc_id", "text", "source", "lang", *own])
    for stage in (without_repeated_lines, one_per_group, mix_documents):
        got = stage(table)
        assert got.columns == table.columns
        assert {tuple(r)[4:] for r in got.collect()} <= {r[4:] for r in rows}, stage


def test_mix_with_null_and_repeated_ids(spark):
    ids = [None] * 40 + [7] * 40 + list(range(100, 140))
    rows = spark.createDataFrame([(i, f"t{n} w w", "abc"[n % 3]) for n, i in enumerate(ids)],
                                 "doc_id long, text string, source string")
    mixed = collections.Counter(r.text for r in mix_documents(rows).collect())
    assert max(mixed.values()) <= 3
    assert sum(mixed.values()) == sum(r.copies for r in mix_plan(rows).collect())


def test_chat_repair_is_cheapest(spark):
    rng = random.Random(3)
    roles = ["user", "assistant", "assistant", "system", "tool", None]
    turns = [(c, t, rng.choice(roles), None if t == 2 else f"t{t}")
             for c in [None, *range(40)] for t in range(2000 if c == 7 else rng.choice([1, 3, 6]))]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    costs = RepairCosts()
    moves = _moves(costs)

    def price(given, after, new):
        swapped = {given, ROLES[new]} == {"system", "assistant"}
        return moves[after, new][0] + (np.inf if swapped else costs.relabel * (given in ROLES and given != ROLES[new]))

    by_conversation = collections.defaultdict(list)
    for row in format_chats(rows.repartition(9)).collect():
        by_conversation[row.conv_id].append(row)
    assert sum(map(len, by_conversation.values())) == len(turns)
    for rows in by_conversation.values():
        rows.sort(key=lambda r: r.turn)
        states = [START, *(ROLES.index(r.repaired_role) for r in rows)]
        got = sum(price(r.role, a, b) for r, a, b in zip(rows, states, states[1:]))
        best = np.where(np.arange(START + 1) == START, 0.0, np.inf)
        for row in rows:
            best = np.array([min([best[a] + price(row.role, a, new) for a in range(START + 1)
                                  if (a, new) in moves], default=np.inf) for new in range(START + 1)])
        assert got == best.min()


def _every_repair(given, costs):
    """Cost of the cheapest legal chat, found by trying all roles, merges and insertions."""
    best = np.inf
    changes = [(role, added) for role in "sua" for added in ("merge", "", "s", "u", "a")]
    for repair in itertools.product(changes, repeat=len(given)):
        chat, cost = "", 0
        for role, (new, added) in zip(given, repair):
            cost += costs.relabel * (role in "sua" and role != new)
            if {role, new} == {"s", "a"} or added == "merge" and chat[-1:] != new:
                break
            cost += {"merge": costs.merge, "": 0}.get(added, costs.insert)
            chat += "" if added == "merge" else added + new
        else:
            if re.fullmatch("s?(ua)*u?", chat):
                best = min(best, cost)
    return best


def test_short_chats_against_every_repair(spark):
    chats = [chat for n in (1, 2, 3) for chat in itertools.product("sua?", repeat=n)]
    names = {"s": "system", "u": "user", "a": "assistant", "?": "tool"}
    rows = spark.createDataFrame([(c, t, names[role], f"{c}.{t}") for c, chat in enumerate(chats)
                                  for t, role in enumerate(chat)], "conv_id long, turn long, role string, text string")
    got = collections.defaultdict(list)
    for row in sorted(format_chats(rows, closing="|", opening="{role}:").collect(), key=lambda r: (r.conv_id, r.turn)):
        got[row.conv_id].append(row)
    costs = RepairCosts()
    for c, chat in enumerate(chats):
        price, messages = 0, []
        for row in got[c]:
            assert {row.role, row.repaired_role} != {"system", "assistant"}
            price += costs.relabel * (row.role != "tool" and row.role != row.repaired_role)
            price += costs.merge * (row.action == "merge") + costs.insert * (row.inserted_role is not None)
            if row.action == "merge":
                messages[-1] += f"\n{c}.{row.turn}"
            else:
                messages += [f"{row.inserted_role}:"] * (row.inserted_role is not None)
                messages.append(f"{row.repaired_role}:{c}.{row.turn}")
        assert price == _every_repair(chat, costs), chat
        assert "".join(r.rendered for r in got[c]) + "|" == "|".join(messages) + "|"
        assert re.fullmatch("s?(ua)*u?", "".join(m[0] for m in messages))
