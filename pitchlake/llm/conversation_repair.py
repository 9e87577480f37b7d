"""Repair of logged conversations at the least cost of edits.

A sound conversation may open with a system turn and then alternates between
user and assistant, the assistant last; none at all is sound too.  Turns without
text and repeated ones have to go.  What else to delete, give another role, keep
or insert is a shortest path over four states (the role said last), found by
dynamic programming from the last turn back to the first.

A conversation can be of any length, so its turns lie in sorted chunks that tasks
work on side by side.  Each chunk first assumes that the conversation ends with
it.  Costs that differ by a constant lead to the same edits, and they soon become
alike whatever was assumed: fix-up passes run only chunks whose following chunk
turned out otherwise, and only as far back as the old and new costs differ.  The
edits then follow the costs from the first turn on.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchlake.llm.tables import stored

WHITE_SPACE = " \t\n\x0b\x0c\r"
CHUNK_TURNS = 1 << 16

DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"  # in the order that settles ties
COST = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
TRUNCATED_COST = 1

# What was said last: nothing yet, a system, user or assistant turn.  A system turn can only be kept.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
ROLE_OF = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
INITIAL = "-sua"
ANSWER = (USER, USER, ASSISTANT, USER)

Costs = tuple[int, ...]
FORCED, CUT, WHOLE = "x", "t", "."


def _with_inserts(costs: list[int]) -> Costs:
    """``costs`` by state where turns may also be inserted first."""
    for _ in range(3):
        costs = [min(c, COST[INSERT] + costs[ANSWER[s]]) for s, c in enumerate(costs)]
    return tuple(costs)


def _alike(costs: Costs) -> Costs:
    """One form for all costs that differ by a constant."""
    least = min(costs)
    return tuple(c - least for c in costs)


AT_END = _with_inserts([0, 1000, 1000, 0])


def _choices(state: int, kind: str, after: Costs) -> list[tuple[int, str, int]]:
    """(cost to the end, edit, next state) for every edit that deals with a turn of ``kind``, cheapest letter first."""
    extra = TRUNCATED_COST if kind[1] == CUT else 0
    said = ROLE_OF.get(kind[0])
    out = [(COST[DELETE] + after[state], DELETE, state)]
    if said and (said == ANSWER[state] or (state == NOTHING and said == SYSTEM)):
        out.append((COST[KEEP] + extra + after[said], KEEP, said))
    return [*out, (COST[REROLE] + extra + after[ANSWER[state]], REROLE, ANSWER[state])]


@lru_cache(maxsize=100_000)
def costs_before(kind: str, after: Costs) -> Costs:
    """Costs by state before a turn, up to a constant, from those after it.  A turn that has to go changes none."""
    if kind[1] == FORCED:
        return after
    return _alike(_with_inserts([min(_choices(s, kind, after))[0] for s in range(4)]))


@lru_cache(maxsize=100_000)
def edits_at(state: int, kind: str, after: Costs) -> tuple[str, int]:
    """The edits from ``state`` up to and with a turn, each a letter and the initial of an inserted or new role, and the next state."""
    if kind[1] == FORCED:
        return DELETE + "-", state
    out = ""
    costs = _with_inserts([min(_choices(s, kind, after))[0] for s in range(4)])
    while True:
        inserted = (COST[INSERT] + costs[ANSWER[state]], INSERT, ANSWER[state])
        for cost, edit, then in sorted([*_choices(state, kind, after), inserted], key=lambda c: c[1]):
            if cost == costs[state]:
                break
        out += edit + (INITIAL[then] if edit in (INSERT, REROLE) else "-")
        state = then
        if edit != INSERT:
            return out, state


def _back(kinds: list[str], end: Costs) -> Costs:
    for kind in reversed(kinds):
        end = costs_before(kind, end)
    return end


def _fix_up(kinds: list[str], old_end: Costs, old_start: Costs, end: Costs) -> Costs:
    """Start costs for a new ``end``; where they meet the old ones, the rest of the old pass holds."""
    for kind in reversed(kinds):
        if end == old_end:
            return old_start
        end, old_end = costs_before(kind, end), costs_before(kind, old_end)
    return end


def _trace(kinds: list[str], end: Costs, state: int, last: bool) -> tuple[list[str], int]:
    """Edits for each turn of a chunk and the state after it; the last chunk also gets what a sound end lacks."""
    after = [end]
    for kind in reversed(kinds[1:]):
        after.append(costs_before(kind, after[-1]))
    edits = []
    for kind, costs in zip(kinds, reversed(after)):
        made, state = edits_at(state, kind, costs)
        edits.append(made)
    while last and state in (SYSTEM, USER):
        state = ANSWER[state]
        edits[-1] += INSERT + INITIAL[state]
    return edits, state


def _first_passes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        yield pd.DataFrame({"chunk": b["chunk"], "end": [list(AT_END)] * len(b), "start": [list(_back(list(k), AT_END)) for k in b["kinds"]]})


def _later_passes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        starts = [list(_fix_up(list(k), tuple(old), tuple(start), tuple(end)))
                  for k, old, start, end in zip(b["kinds"], b["end"], b["start"], b["next"])]
        yield pd.DataFrame({"chunk": b["chunk"], "end": b["next"], "start": starts})


def _ends(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        ends = [[_trace(list(k), tuple(end), s, False)[1] for s in range(4)] for k, end in zip(b["kinds"], b["end"])]
        yield pd.DataFrame({"conv_id": b["conv_id"], "chunk": b["chunk"], "ends": ends})


def _follow(chunks: pd.DataFrame) -> pd.DataFrame:
    """The state in which each chunk of a conversation begins."""
    chunks = chunks.sort_values("chunk")
    states = [NOTHING]
    for ends in chunks["ends"]:
        states.append(int(ends[states[-1]]))
    return pd.DataFrame({"chunk": chunks["chunk"], "state": states[:-1]})


def _traces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        yield pd.DataFrame({"chunk": b["chunk"], "edits": [
            _trace(list(k), tuple(end), int(state), last)[0] for k, end, state, last in zip(b["kinds"], b["end"], b["state"], b["last"])]})


VECTORS = "chunk long, end array<int>, start array<int>"


def numbered_turns(turns: DataFrame) -> DataFrame:
    """Distinct turns in order of conversation, with their ``place``, number of ``copies`` and ``fault``.

    ``turns`` has conv_id, turn, role and text.  Turns of a conversation follow each
    other by number, a null number first, then by role and text.  The fault is
    ``blank`` without text, else ``duplicate`` if an earlier turn has the same role
    and text, else ``truncated`` if the text doesn't end in . ! or ?, else null.
    Copies that share even the number are one row; all but the first are
    duplicates.  Null role and text count as empty.
    """
    turns = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                         F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
                         F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    content = [F.xxhash64(F.lit(n), "role", "text").alias(f"content_{n}") for n in (1, 2)]
    turns = stored(turns.groupBy("conv_id", "turn", "role", "text").agg(F.count("*").alias("copies")).select("*", *content))
    # a null number is the least; joined by number too, so a text that is said very often makes no large group
    first = (turns.groupBy("conv_id", "content_1", "content_2").agg(F.min(F.struct("turn")).alias("first"))
             .select(F.col("conv_id").alias("first_conv_id"), F.col("first.turn").alias("first_turn"),
                     F.col("content_1").alias("first_content_1"), F.col("content_2").alias("first_content_2")))
    same = [F.col(c).eqNullSafe(F.col(f"first_{c}")) for c in ("conv_id", "turn", "content_1", "content_2")]
    end = F.substring(F.rtrim("text", F.lit(WHITE_SPACE)), -1, 1)
    fault = F.when(end == "", "blank").when(F.col("first_content_1").isNull(), "duplicate").when(~end.isin(".", "!", "?"), "truncated")
    found = turns.join(first, same, "left").select("conv_id", "turn", "role", "text", "copies", fault.alias("fault"))
    order = ["conv_id", "turn", "role", "text"]
    return stored(found.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()))


def _chunks(turns: DataFrame, chunk_turns: int) -> DataFrame:
    """(conv_id, chunk, kinds, several, last): runs of turns that lie next to each other; ``chunk`` is the first place."""
    kind = F.concat(F.when(F.substring("role", 1, 1).isin(*ROLE_OF), F.substring("role", 1, 1)).otherwise("-"),
                    F.when(F.col("fault") == "truncated", CUT).when(F.col("fault").isNull(), WHOLE).otherwise(FORCED))
    chunks = (turns.groupBy("conv_id", F.floor(F.col("place") / chunk_turns).alias("run"))
              .agg(F.min("place").alias("chunk"), F.sort_array(F.collect_list(F.struct("place", kind.alias("kind")))).alias("turns")))
    number, size = Window.partitionBy("conv_id").orderBy("chunk"), F.count("*").over(Window.partitionBy("conv_id"))
    order = chunks.select("conv_id", "chunk", size.alias("chunks"), F.lead("chunk").over(number).isNull().alias("last"))
    return stored(chunks.select("chunk", F.col("turns.kind").alias("kinds")).join(order, "chunk")
                  .select("conv_id", "chunk", "kinds", (F.col("chunks") > 1).alias("several"), "last"))


def _settled_costs(chunks: DataFrame) -> DataFrame:
    """(chunk, end, start): costs by state at both ends of every chunk, each up to a constant."""
    vectors = stored(chunks.select("chunk", "kinds").mapInPandas(_first_passes, VECTORS))
    several = chunks.where("several").select("conv_id", "chunk")
    while True:
        following = F.lead("start").over(Window.partitionBy("conv_id").orderBy("chunk"))
        late = stored(vectors.join(several, "chunk").withColumn("next", following).where("next <> end").select("chunk", "end", "start", "next"))
        if late.isEmpty():
            return vectors
        fixed = late.join(chunks.select("chunk", "kinds"), "chunk").mapInPandas(_later_passes, VECTORS)
        vectors = stored(vectors.join(late, "chunk", "left_anti").unionByName(fixed))


def edited_turns(turns: DataFrame, chunk_turns: int = CHUNK_TURNS) -> DataFrame:
    """``numbered_turns`` with ``edits``: what to do before, with and after each turn.

    An edit is a letter (D, I, K, R) and the initial of an inserted or new role.
    The cheapest edits win; of several, those whose letters come first in the
    alphabet.
    """
    chunks = _chunks(turns, chunk_turns)
    costs = _settled_costs(chunks)
    ends = chunks.where("several").join(costs, "chunk").select("conv_id", "chunk", "kinds", "end").mapInPandas(_ends, "conv_id long, chunk long, ends array<int>")
    states = ends.groupBy("conv_id").applyInPandas(_follow, "chunk long, state int")  # one row for each chunk
    traced = (chunks.join(costs, "chunk").join(states, "chunk", "left")
              .select("chunk", "kinds", "end", F.coalesce("state", F.lit(NOTHING)).alias("state"), "last")
              .mapInPandas(_traces, "chunk long, edits array<string>"))
    edits = traced.select("chunk", F.posexplode("edits").alias("at", "edits")).select((F.col("chunk") + F.col("at")).alias("place"), "edits")
    return turns.join(edits, "place")


def repaired_turns(edited: DataFrame) -> DataFrame:
    """(conv_id, place, part, role, text) of the turns that the edits leave and insert, in the order of place and part."""
    steps = F.posexplode(F.regexp_extract_all("edits", F.lit("[IKR]."), F.lit(0))).alias("part", "edit")
    inserted, new = F.col("edit").startswith(INSERT), F.substring("edit", 2, 1)
    return edited.select("conv_id", "place", "role", "text", steps).select(
        "conv_id", "place", "part", F.when(new == "u", "user").when(new == "a", "assistant").otherwise(F.col("role")).alias("role"),
        F.when(inserted, "").otherwise(F.col("text")).alias("text"))


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of the lines of each conversation, read as they come."""
    current, digest = None, None
    for b in batches:
        done = []
        for conv_id, line in zip(b["conv_id"].astype("Int64"), b["line"]):
            key = None if conv_id is pd.NA else int(conv_id)
            if digest is None or key != current:
                if digest is not None:
                    done.append((current, digest.hexdigest()))
                current, digest = key, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(line.encode())
        yield pd.DataFrame(done, columns=["conv_id", "repaired_sha256"]).astype({"conv_id": "Int64"})
    if digest is not None:
        yield pd.DataFrame([(current, digest.hexdigest())], columns=["conv_id", "repaired_sha256"]).astype({"conv_id": "Int64"})


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256): a digest of the ``role:text`` lines of every repaired conversation.

    One digest covers one running text, so a task reads a conversation from end to end, but holds only a batch of it.
    """
    lines = repaired.select("conv_id", "place", "part", F.concat("role", F.lit(":"), "text").alias("line"))
    return (lines.repartition("conv_id").sortWithinPartitions("conv_id", "place", "part").select("conv_id", "line")
            .mapInPandas(_digests, "conv_id long, repaired_sha256 string"))


def _joined(rows: DataFrame, chunk_turns: int) -> DataFrame:
    """Pieces of (conv_id, place, audit, illegal, first, final) put together, first by chunk, then by conversation."""
    run = F.floor(F.col("place") / chunk_turns)
    for by in (["conv_id", run.alias("run")], ["conv_id"]):
        before = F.lag("final").over(Window.partitionBy("conv_id", *([run] if len(by) > 1 else [])).orderBy("place"))
        pair = F.concat("before", "first")
        rows = (rows.withColumn("before", before).groupBy(*by)
                .agg(F.min("place").alias("place"),
                     F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("place", "audit"))), lambda x: x["audit"]), "").alias("audit"),
                     (F.sum("illegal") + F.count_if(F.col("before").isNotNull() & ~pair.isin("su", "ua", "au"))).alias("illegal"),
                     F.min_by("first", "place").alias("first"), F.max_by("final", "place").alias("final")).drop("run"))
    return rows


def audit_conversations(turns: DataFrame, chunk_turns: int = CHUNK_TURNS) -> DataFrame:
    """Faults and cheapest repair of every conversation in ``turns`` (conv_id, turn, role, text).

    Per conversation: ``gaps`` in the turn numbers; ``blank``, ``duplicate`` and
    ``truncated`` turns; ``illegal`` pairs of neighbouring roles; the ``cost`` of the repair;
    ``audit``, the letters of its edits in order (D delete, I insert, K keep, R give
    another role); and the digest of what it leaves, that of nothing included.  Rows
    without a conv_id are one conversation, other columns are ignored, and without
    rows the result is empty.  ``numbered_turns`` says how nulls, ties and repeated
    rows count.
    """
    edited = stored(edited_turns(numbered_turns(turns), chunk_turns))
    letters = F.regexp_replace("edits", "(.).", "$1")
    more = F.col("copies") - 1
    # copies are deleted right after the first, before anything that is inserted for a sound end
    own = F.regexp_extract(letters, "^(I*[DKR])(.*)$", 1)
    audit = F.concat(own, F.repeat(F.lit(DELETE), more.cast("int")), F.regexp_extract(letters, "^(I*[DKR])(.*)$", 2))
    initial = F.when(F.substring("role", 1, 1).isin(*ROLE_OF), F.substring("role", 1, 1)).otherwise("-")
    texts = _joined(edited.select("conv_id", "place", audit.alias("audit"), more.alias("illegal"), initial.alias("first"), initial.alias("final")), chunk_turns)

    def n(fault: str) -> Column:
        return F.sum(F.when(F.col("fault") == fault, 1).otherwise(0))

    blank = F.sum(F.when(F.col("fault") == "blank", F.col("copies")).otherwise(0))
    copies = F.sum(F.when(F.col("fault") == "duplicate", F.col("copies")).when(F.coalesce("fault", F.lit("")) != "blank", more).otherwise(0))
    deleted, kept_cut = F.length(F.regexp_replace(letters, "[^D]", "")) + more, (F.col("fault") == "truncated") & letters.rlike("[KR]")
    cost = (COST[DELETE] * deleted + COST[INSERT] * F.length(F.regexp_replace(letters, "[^IR]", ""))
            + F.when(kept_cut, TRUNCATED_COST).otherwise(0))
    numbers = edited.groupBy("conv_id", "turn").agg(blank.alias("blank"), copies.alias("duplicate"), n("truncated").alias("truncated"), F.sum(cost).alias("cost"))
    totals = numbers.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps"),
        *[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "cost")])
    digests = conversation_digests(repaired_turns(edited))

    def joined(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
        return left.join(right.withColumnRenamed("conv_id", "other_id"), F.col("conv_id").eqNullSafe(F.col("other_id")), how).drop("other_id")

    return joined(joined(totals, texts, "inner"), digests, "left").select(
        "conv_id", *[F.col(c).cast("long").alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")], "audit",
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
