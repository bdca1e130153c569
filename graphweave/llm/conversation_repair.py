"""Repairing the turn structure of conversations with the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of a
user and an assistant turn.  Every turn is kept, given another role or deleted, and
empty turns may be inserted; the cheapest list of edits wins, and among equally
cheap ones the first in ASCII order of the edits' initials.

The turns of all conversations are sorted as one table and cut into blocks of a
fixed number of rows, so a conversation of any length is spread over many tasks.
Within a block a depth-first branch-and-bound finds the best edits for every role
that may come before it and every role that it may end with.  A conversation's
blocks are then chained by these few numbers alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from .common import save_table

KEEP, REROLE, DELETE, INSERT = 0, 3, 4, 3
TRUNCATED = 3  # added for a truncated turn that stays
BLOCK_BITS = 7  # a block holds at most 2 ** 7 turns

# What the repaired conversation holds so far: nothing, or a last turn of this role.
NOTHING, SYSTEM, USER, ASSISTANT = STATES = range(4)
# The only role that may be inserted next, and what a conversation that ends here still lacks.
NEXT = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ENDING = {NOTHING: "", SYSTEM: "ua", USER: "a", ASSISTANT: ""}
SOUND_PAIRS = {"su", "ua", "au"}
NEVER = 1 << 40
BLANKS = " \t\n\v\f\r"
# Results of a task's earlier blocks: most conversations share a few patterns of turns.
SOLVED: dict[str, list[tuple[int, int, int, str]]] = {}
MOST_SOLVED = 20_000


def row_edits(role: str, fault: str, state: int) -> list[tuple[str, int, int]]:
    """Edits of one turn after ``state``: (edit, cost, next state).

    ``role`` is its initial, ``fault`` is ``x`` if it must go, ``t`` if truncated.
    """
    edits = [("D", DELETE, state)]
    if fault == "x":
        return edits
    extra = TRUNCATED if fault == "t" else 0
    if role == "s" and state == NOTHING:
        edits.append(("K", KEEP + extra, SYSTEM))
    if role == "nsua"[NEXT[state]]:
        edits.append(("K", KEEP + extra, NEXT[state]))
    else:
        edits.append(("R", REROLE + extra, NEXT[state]))
    return edits


def suffix_bounds(turns: list[tuple[str, str]], end: int) -> list[list[int]]:
    """For every turn and state, the least that the rest costs if it is to end in ``end``.

    Insertions stand before the turn that they precede, so none follows the last.
    """
    bounds = [[0 if s == end else NEVER for s in STATES]]
    for role, fault in reversed(turns):
        after = bounds[-1]
        row = [min(cost + after[to] for _, cost, to in row_edits(role, fault, s)) for s in STATES]
        bounds.append([min(row[s], INSERT + row[NEXT[s]], 2 * INSERT + row[NEXT[NEXT[s]]])
                       for s in STATES])
    return bounds[::-1]


def search(turns: list[tuple[str, str]], start: int, end: int) -> tuple[int, str] | None:
    """The cheapest edits that lead from ``start`` to ``end``, first in ASCII order; or none.

    Depth first with an explicit stack.  A branch is cut when its cost and the bound
    of the rest exceed the best result so far, or when its node was reached before
    by edits that are no worse.
    """
    bounds = suffix_bounds(turns, end)
    best: tuple[int, str] | None = None
    reached: dict[tuple[int, int], tuple[int, str]] = {}
    stack = [(0, start, 0, "")]
    while stack:
        i, state, cost, edits = stack.pop()
        least = cost + bounds[i][state]
        if least >= NEVER or (best and (least, edits) > (best[0], best[1][:len(edits)])):
            continue
        if reached.get((i, state), (NEVER, "")) <= (cost, edits):
            continue
        reached[i, state] = (cost, edits)
        if i == len(turns):
            best = min(best or (cost, edits), (cost, edits))
            continue
        branches = [(cost + more + bounds[i + 1][to], edit, i + 1, to, cost + more)
                    for edit, more, to in row_edits(*turns[i], state)]
        branches.append((cost + INSERT + bounds[i][NEXT[state]], "I", i, NEXT[state],
                         cost + INSERT))
        # The most promising branch is pushed last and so followed first.
        for _, edit, j, to, spent in sorted(branches, reverse=True):
            stack.append((j, to, spent, edits + edit))
    return best


def solve_block(turns: str) -> list[tuple[int, int, int, str]]:
    """(start, end, cost, edits) for all states; ``turns`` has two characters a turn."""
    if turns not in SOLVED:
        if len(SOLVED) >= MOST_SOLVED:
            SOLVED.clear()
        pairs = list(zip(turns[::2], turns[1::2]))
        found = [(s, e, search(pairs, s, e)) for s in STATES for e in STATES]
        SOLVED[turns] = [(s, e, *best) for s, e, best in found if best]
    return SOLVED[turns]


def block_summary(turns: str) -> tuple[str, str, int, list[tuple[int, int, int, int]]]:
    """First and last role, unsound neighbours, and (start, end, cost, place in ASCII order)."""
    roles = turns[::2]
    ways = solve_block(turns)
    order = {edits: i for i, edits in enumerate(sorted({w[3] for w in ways}))}
    return (roles[0], roles[-1],
            sum(a + b not in SOUND_PAIRS for a, b in zip(roles, roles[1:])),
            [(s, e, cost, order[edits]) for s, e, cost, edits in ways])


def chain_blocks(blocks: list) -> list[tuple[int, int, int, bool]]:
    """(block, start, end, is last) along the cheapest chain through a conversation's blocks."""
    rest = [INSERT * len(ENDING[s]) for s in STATES]
    costs = [rest]
    for b in reversed(blocks):
        rest = [min((w["cost"] + rest[w["end"]] for w in b["ways"] if w["start"] == s),
                    default=NEVER) for s in STATES]
        costs.append(rest)
    costs.reverse()
    out, state = [], NOTHING
    for i, b in enumerate(blocks):
        # Edits of equal number end in a turn, so different ones differ within the block.
        _, _, end = min((w["cost"] + costs[i + 1][w["end"]], w["place"], w["end"])
                        for w in b["ways"] if w["start"] == state)
        out.append((b["block"], state, end, i == len(blocks) - 1))
        state = end
    return out


def turn_edits(turns: str, start: int, end: int, last: bool) -> list[str]:
    """What becomes of each turn of a block: ``D`` or ``K``, or ``U``/``A`` for a new role.

    ``u`` and ``a`` around it stand for inserted turns.
    """
    edits = next(w[3] for w in solve_block(turns) if w[:2] == (start, end))
    out, state, inserted, turn = [], start, "", 0
    for edit in edits:
        if edit == "I":
            state = NEXT[state]
            inserted += "nsua"[state]
            continue
        if edit == "R":
            state = NEXT[state]
            edit = "nsUA"[state]
        elif edit == "K":
            state = SYSTEM if turns[2 * turn] == "s" else NEXT[state]
        out.append(inserted + edit)
        inserted, turn = "", turn + 1
    if last:
        out[-1] += ENDING[state]
    return out


def mark_faults(turns: DataFrame, conv_id: str, turn: str, role: str, text: str) -> DataFrame:
    """``conv_id, turn, role, text, fault`` in whole: blank, duplicate, truncated or null."""
    rows = save_table(turns.select(
        turns[conv_id].alias("conv_id"), turns[turn].alias("turn"),
        F.coalesce(turns[role], F.lit(" ")).alias("role"),
        F.coalesce(turns[text], F.lit(" ")).alias("text"),
        F.monotonically_increasing_id().alias("row")))
    # Turns count as equal if a 256-bit hash of role and text is; counted before the shuffle.
    content = F.sha2(F.to_json(F.struct("role", "text")), 256)
    place = F.struct("turn", "row")
    repeated = save_table(
        rows.groupBy("conv_id", content.alias("content"))
        .agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n"))
    same = rows["conv_id"].eqNullSafe(repeated["conv_id"]) & (content == repeated["content"])
    last_sign = F.substring(F.rtrim("text", F.lit(BLANKS)), -1, 1)
    fault = (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank")
             .when(place > F.col("first"), "duplicate")
             .when(~last_sign.isin(".", "!", "?"), "truncated"))
    return rows.join(repeated, same, "left").select(
        rows["conv_id"], "turn", "role", "text", "row", fault.alias("fault"))


def repair_conversations(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn",
                         role: str = "role", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """The repaired turns of all conversations, and a report with one row per conversation.

    Repaired turns have ``conv_id``, ``place`` (increasing within a conversation),
    ``role`` and ``text``; inserted ones are empty.  The report has ``conv_id``,
    ``gaps`` (turn numbers missing between the least and the greatest), ``blank``,
    ``duplicate`` and ``truncated`` (turns by their first fault), ``illegal``
    (neighbours that may not follow each other), ``cost`` and ``audit`` (the edits'
    initials: keep, rerole, delete, insert).

    Turns are taken by number, nulls first; equal numbers by role and text hash,
    so repeated rows stand together and all but the first are duplicates.  A null
    role or text is one blank.  Only the first letter of a role counts.  Null ids
    make a conversation of their own.  An empty table gives two empty tables.
    """
    order = [F.asc("conv_id"), F.asc("turn"), F.asc("role"), F.asc("content"), F.asc("row")]
    initial = F.substring("role", 1, 1)
    code = F.concat(F.when(initial.isin("s", "u", "a"), initial).otherwise("o"),
                    F.when(F.col("fault").isin("blank", "duplicate"), "x")
                    .when(F.col("fault") == "truncated", "t").otherwise("-"))
    # Ordered ranges of rows: a long conversation simply runs on in the next range.
    ordered = save_table(
        mark_faults(turns, conv_id, turn, role, text).withColumn("content", F.xxhash64("text"))
        .repartitionByRange(*order).sortWithinPartitions(*order)
        .withColumn("code", code).withColumn("place", F.monotonically_increasing_id())
        .select("conv_id", "turn", "role", "text", "fault", "code", "place"))
    block = F.shiftright("place", BLOCK_BITS).alias("block")

    summary = F.udf(block_summary, "first string, last string, illegal long, "
                                   "ways array<struct<start int, end int, cost long, place int>>")
    in_order = F.array_sort(F.collect_list(F.struct("place", "code")))
    blocks = save_table(
        ordered.groupBy("conv_id", block).agg(in_order.alias("rows"))
        .select("conv_id", "block", F.col("rows")[0]["place"].alias("first_place"),
                F.array_join("rows.code", "").alias("turns"))
        .withColumn("summary", summary("turns")))
    chain = F.udf(chain_blocks, "array<struct<block long, start int, end int, last boolean>>")
    chained = save_table(
        blocks.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
            "block", "summary.first", "summary.last", "summary.illegal", "summary.ways")))
            .alias("blocks"))
        .select("conv_id", unsound_neighbours(F.col("blocks")).alias("illegal"),
                F.explode(chain("blocks")).alias("way")))
    edit = F.udf(turn_edits, "array<string>")
    ways = chained.select(F.col("conv_id").alias("id"), "illegal", "way.*")
    solved = save_table(
        blocks.join(ways, blocks["conv_id"].eqNullSafe(ways["id"]) & (
            blocks["block"] == ways["block"]))
        .select("conv_id", blocks["block"], "illegal", "first_place",
                edit("turns", "start", "end", "last").alias("edits")))
    rows = ordered.join(
        solved.select("first_place", F.posexplode("edits").alias("i", "edits"))
        .select((F.col("first_place") + F.col("i")).alias("place"), "edits"), "place")
    return repaired_turns(rows), conversation_report(rows, solved)


def unsound_neighbours(blocks: Column) -> Column:
    """Neighbours that may not follow each other, within all blocks and where two meet."""
    inside = F.aggregate(blocks, F.lit(0).cast("long"), lambda n, b: n + b["illegal"])
    met = F.zip_with(F.slice(blocks, 1, F.size(blocks) - 1), F.slice(blocks, 2, F.size(blocks)),
                     lambda a, b: F.concat(a["last"], b["first"]))
    return inside + F.size(F.filter(met, lambda pair: ~pair.isin(*sorted(SOUND_PAIRS))))


def repaired_turns(rows: DataFrame) -> DataFrame:
    """One row for every turn that stays or is inserted."""
    steps = F.posexplode(F.split("edits", "")).alias("step", "edit")
    new_role = (F.when(F.lower("edit") == "u", "user").when(F.lower("edit") == "a", "assistant")
                .otherwise(F.col("role")))
    return (rows.select("conv_id", "place", "role", "text", steps).filter("edit NOT IN ('D', '')")
            .select("conv_id", F.struct("place", "step").alias("place"), new_role.alias("role"),
                    F.when(F.col("edit").isin("u", "a"), "").otherwise(F.col("text")).alias("text")))


def conversation_report(rows: DataFrame, solved: DataFrame) -> DataFrame:
    """Counts, cost and edits of every conversation; the edits are joined block by block."""
    stays = F.when(F.col("edits").contains("D"), DELETE).otherwise(
        F.when(F.col("fault") == "truncated", TRUNCATED).otherwise(0)
        + F.when(F.col("edits").rlike("[UA]"), REROLE).otherwise(KEEP))
    gaps = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    counts = rows.groupBy("conv_id").agg(
        F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
        F.sum(stays + INSERT * F.regexp_count("edits", F.lit("[ua]"))).cast("long").alias("cost"))
    audit = F.translate(F.array_join("edits", ""), "uaUA", "IIRR").alias("audit")
    audits = (solved.groupBy(F.col("conv_id").alias("id"))
              .agg(F.max("illegal").alias("illegal"),
                   F.array_sort(F.collect_list(F.struct("block", audit))).alias("parts")))
    return counts.join(audits, counts["conv_id"].eqNullSafe(audits["id"])).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost",
        F.array_join("parts.audit", "").alias("audit"))
