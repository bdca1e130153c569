import heapq
import itertools
import random

import pytest

from graphweave.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string"
LETTERS = ["u-", "a-", "s-", "o-", "ut", "at", "ux", "ax", "st", "sx"]


def cheapest(turns, start=0):
    """Uniform-cost search over whole (cost, edits) labels: the first finished one is the answer."""
    heap, done = [(0, "", 0, start, ())], set()
    while heap:
        cost, edits, i, state, roles = heapq.heappop(heap)
        if (i, state) in done:
            continue
        done.add((i, state))
        if i == len(turns) + 1:
            return cost, edits, roles
        if i == len(turns) and state in (0, 3):
            heapq.heappush(heap, (cost, edits, i + 1, state, roles))
        nxt = 3 if state == 2 else 2
        heapq.heappush(heap, (cost + 3, edits + "I", i, nxt, roles + ("I",)))
        if i == len(turns):
            continue
        role, fault = turns[i]
        heapq.heappush(heap, (cost + 4, edits + "D", i + 1, state, roles))
        if fault == "x":
            continue
        more = 3 if fault == "t" else 0
        if role == "s" and state == 0:
            heapq.heappush(heap, (cost + more, edits + "K", i + 1, 1, roles + (i,)))
        if role == "_sua"[nxt]:
            heapq.heappush(heap, (cost + more, edits + "K", i + 1, nxt, roles + (i,)))
        heapq.heappush(heap, (cost + 3 + more, edits + "R", i + 1, nxt, roles + (i,)))


def expected(rows):
    """The report and repaired turns of one conversation in plain Python.

    Rows must have unique turn numbers or be exact copies.
    """
    rows = sorted(((t, r or " " if r is None else r, x if x is not None else " ")
                   for _, t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0))
    seen, faults = set(), []
    for _, role, text in rows:
        bare = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen
                      else "truncated" if bare[-1] not in ".!?" else None)
        seen.add((role, text))
    initials = [(r[:1] if r[:1] in ("s", "u", "a") else "o") for _, r, _ in rows]
    code = {"blank": "x", "duplicate": "x", "truncated": "t", None: "-"}
    cost, audit, steps = cheapest([(i, code[f]) for i, f in zip(initials, faults)])
    turns = []
    for n, step in enumerate(steps):
        system = initials[steps[0]] == "s" and audit.lstrip("D")[0] == "K" if steps[0] != "I" else 0
        due = "user" if (n - bool(system)) % 2 == 0 else "assistant"
        if step == "I":
            turns.append((due, ""))
        else:
            role = rows[step][1]
            fits = n == 0 and system or role[:1] == due[0]
            turns.append((role if fits else due, rows[step][2]))
    numbers = [t for t, _, _ in rows if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    return (gaps, *[faults.count(f) for f in ("blank", "duplicate", "truncated")], illegal, cost,
            audit), turns


def repaired_by_id(spark, rows):
    turns, report = repair.repair_conversations(spark.createDataFrame(rows, SCHEMA))
    out = {r["conv_id"]: [tuple(r)[1:], []] for r in report.collect()}
    for r in sorted(turns.collect(), key=lambda r: r["place"]):
        out[r["conv_id"]][1].append((r["role"], r["text"]))
    return {k: tuple(v) for k, v in out.items()}


def test_search_finds_the_cheapest_first_edits():
    short = itertools.chain.from_iterable(itertools.product(LETTERS, repeat=n) for n in (1, 2, 3))
    rng = random.Random(5)
    long = [tuple(rng.choices(LETTERS, k=rng.randint(4, 60))) for _ in range(150)]
    for letters in itertools.chain(short, long):
        ways = repair.solve_block("".join(letters))
        endings = [(cost + 3 * len(repair.ENDING[end]), edits + "I" * len(repair.ENDING[end]))
                   for start, end, cost, edits in ways if start == repair.NOTHING]
        assert min(endings) == cheapest(letters)[:2]


@pytest.mark.parametrize("block_bits", [7, 1])
def test_random_conversations_equal_plain_python(spark, monkeypatch, block_bits):
    monkeypatch.setattr(repair, "BLOCK_BITS", block_bits)
    rng = random.Random(block_bits)
    # Made-up turns for this test, with faults of every kind.
    texts = ["Yes.", "No!", "Why?", "cut off", "", " \n", None, "Fine. ", "so\v"]
    roles = ["user", "assistant", "system", "tool", None, "user", "assistant"]
    rows = []
    for conv in range(120):
        turn = 0
        for _ in range(rng.randint(1, 14)):
            turn += rng.choice([1, 1, 1, 3])
            row = (conv, turn, rng.choice(roles), f"{turn}" * (rng.random() < 0.7)
                   + (rng.choice(texts) or "") if rng.random() < 0.9 else None)
            rows += [row] * rng.choice([1, 1, 1, 1, 2])
        if conv % 9 == 0:
            rows.append((conv, None, "user", "no number."))
    rng.shuffle(rows)
    got = repaired_by_id(spark, rows)
    for conv in range(120):
        assert got[conv] == expected([r for r in rows if r[0] == conv]), conv


def test_one_very_long_conversation_is_cut_into_blocks(spark):
    rows = [(1, t, "user" if t % 2 == 0 else "assistant", f"Turn {t}.") for t in range(5000)]
    rows[2500] = (1, 2500, "assistant", "Turn.")
    audit, turns = repaired_by_id(spark, rows)[1]
    assert audit[-2:] == (3, "K" * 2500 + "R" + "K" * 2499)
    assert [r for r, _ in turns] == ["user", "assistant"] * 2500


def test_null_ids_ties_extra_columns_and_empty_tables(spark):
    rows = [(None, 1, "user", "A question?", 1), (None, 2, "assistant", "An answer.", 2),
            (3, 1, "user", "B.", 3), (3, 1, "user", "A.", 4)]
    table = spark.createDataFrame(rows, SCHEMA + ", place int")
    turns, report = repair.repair_conversations(table)
    assert {r["conv_id"]: r["audit"] for r in report.collect()} == {None: "KK", 3: "KR"}
    assert turns.count() == 4
    turns, report = repair.repair_conversations(table.limit(0))
    assert turns.count() == report.count() == 0
