r"""Conversations repaired into well-formed turns at the least cost.

A well-formed conversation is empty, or holds an optional system turn and then
pairs of a user and an assistant turn.  Turns can be kept (cost 0), given the role
user or assistant (1), deleted (2) or inserted without text (5).  Blank and repeated
turns must be deleted; a truncated turn that stays adds 5.

The edits are a shortest path through a lattice of turns and states (what the
grammar expects next), found by the auction algorithm: every node has a price, a
path grows while the price of its end is matched by an arc, and shrinks when the
price has to rise.  In the end all arcs of all cheapest paths are tight, and the
least of these paths in the order of their edit letters is traced.

Turns are dealt by range, so a conversation of any length spreads over tasks.  It
is solved in stretches of up to 128 turns, for every state that a stretch can begin
and end in; what is compared per conversation are these few costs.  No stretch ends
in an insertion, so of equally cheap paths the letters of one stretch decide.

Edge cases: turns are ordered by number (null first), role and text; a null role or
text is empty; repeated rows are repeated turns; a null conversation id is a
conversation of its own; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.storage import written
from quire.worker import kept

BLANK = " \t\n\x0b\f\r"
STRETCH_BITS = 7
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED = 5  # added where a truncated turn stays

# States: nothing yet, a system turn, a user turn, a complete pair.
STATES = range(4)
_AFTER = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
_NEEDED = {0: "u", 1: "u", 2: "a", 3: "u"}
_ROLE = {"u": "user", "a": "assistant"}
# Insertions that complete a conversation which stops in a state.
_ENDING = {0: "", 1: "II", 2: "I", 3: ""}
# States from which each state can be reached.
_BEFORE = {0: {0}, 1: {0, 1}, 2: set(STATES), 3: set(STATES)}
REMEMBERED = 50_000

Node = tuple[int, int]


def _arcs(codes: str, at: int, state: int) -> Iterator[tuple[str, int, Node]]:
    """Edits (letter, cost, next node) at a turn, in the order of their letters.

    A code is the role's initial, in upper case if the turn is truncated, or ``-`` if it must go.
    """
    if at == len(codes):
        return
    code = codes[at]
    extra = TRUNCATED if code.isupper() else 0
    fitting = _AFTER[state, _NEEDED[state]]
    yield DELETE, COST[DELETE], (at + 1, state)
    yield INSERT, COST[INSERT], (at, fitting)
    if code != "-":
        if (state, code.lower()) in _AFTER:
            yield KEEP, COST[KEEP] + extra, (at + 1, _AFTER[state, code.lower()])
        yield REROLE, COST[REROLE] + extra, (at + 1, fitting)


def cheapest_edits(codes: str, target: int, origins: list[int]) -> dict[int, tuple[int, str]]:
    """For each state to begin in: cost and letters of the cheapest edits that end in ``target``."""
    goal = (len(codes), target)
    arcs = {
        (i, q): [arc for arc in _arcs(codes, i, q) if arc[2][1] in _BEFORE[target]]
        for i in range(len(codes) + 1) for q in _BEFORE[target]
    }
    # Prices never exceed the true distance; turns that must be deleted or are truncated cost two at least.
    price: dict[Node, float] = {}
    ahead = 0
    for i in range(len(codes), -1, -1):
        ahead += COST[DELETE] if i < len(codes) and (codes[i] == "-" or codes[i].isupper()) else 0
        price.update(((i, q), ahead) for q in _BEFORE[target])
    found = {}
    for origin in origins:
        path = [(0, origin)]
        while path[-1] != goal:
            end = path[-1]
            least, ahead_node = min(((cost + price[node], node) for _, cost, node in arcs[end]), default=(float("inf"), end))
            if least > price[end]:
                price[end] = least
                if len(path) > 1:
                    path.pop()
                elif least == float("inf"):
                    break
            else:
                path.append(ahead_node)
        if path[-1] == goal:
            found[origin] = (int(price[path[0]]), _least_letters(arcs, price, path[0], goal))
    return found


def _least_letters(arcs: dict, price: dict[Node, float], origin: Node, goal: Node) -> str:
    """The first path over tight arcs in the order of letters; arcs that lead nowhere are left again."""
    letters, trail, left = [], [(origin, iter(arcs[origin]))], {origin}
    while trail[-1][0] != goal:
        node, rest = trail[-1]
        for letter, cost, ahead in rest:
            if price[node] == cost + price[ahead] and ahead not in left:
                left.add(ahead)
                letters.append(letter)
                trail.append((ahead, iter(arcs[ahead])))
                break
        else:
            trail.pop()
            letters.pop()
    return "".join(letters)


def stretch_edits(codes: str) -> dict[tuple[int, int], tuple[int, str]]:
    """Cost and letters of the cheapest edits for every pair of a first and a last state."""
    known = kept("cheapest edits", dict)
    if codes not in known:
        if len(known) >= REMEMBERED:
            known.clear()
        known[codes] = {
            (origin, target): edits
            for target in STATES
            for origin, edits in cheapest_edits(codes, target, sorted(_BEFORE[target])).items()
        }
    return known[codes]


def _best_states(stretches: list[list[dict]]) -> tuple[int, list[tuple[int, int]]]:
    """The least cost of a conversation and the states in which each of its stretches begins and ends."""
    cost = {state: COST[INSERT] * len(_ENDING[state]) for state in STATES}
    choices = []
    for options in reversed(stretches):
        best: dict[int, tuple[int, int, int]] = {}
        for o in options:
            if o["last"] in cost:
                offer = (o["cost"] + cost[o["last"]], o["place"], o["last"])
                best[o["first"]] = min(best.get(o["first"], offer), offer)
        choices.append({first: last for first, (_, _, last) in best.items()})
        cost = {first: total for first, (total, _, _) in best.items()}
    states, state = [], 0
    for choice in reversed(choices):
        states.append((state, choice[state]))
        state = choice[state]
    return cost[0], states


def placed_turns(turns: DataFrame) -> DataFrame:
    """All turns in order: conv_id, turn, role, text and ``place``, which numbers neighbours consecutively."""
    text = lambda name: F.coalesce(turns[name], F.lit("")).alias(name)
    rows = turns.select("conv_id", "turn", text("role"), text("text"), F.monotonically_increasing_id().alias("copy"))
    order = ["conv_id", "turn", "role", "text", "copy"]  # the copy number spreads a row that is repeated often
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return written(ordered.drop("copy").withColumn("place", F.monotonically_increasing_id()), "turns")


def turn_faults(placed: DataFrame) -> DataFrame:
    """conv_id, place, initial of the role and first fault (blank, duplicate, truncated or null) of each turn."""
    end = F.right(F.rtrim("text", F.lit(BLANK)), F.lit(1))
    rows = placed.select("conv_id", "place", "role", F.left("role", F.lit(1)).alias("initial"), F.md5(F.col("text").cast("binary")).alias("digest"), end.alias("end"))
    firsts = rows.groupBy("conv_id", "role", "digest").agg(F.min("place").alias("place"))
    fault = (
        F.when(F.col("end") == "", "blank")
        .when(F.col("first").isNull(), "duplicate")
        .when(~F.col("end").isin(*".!?"), "truncated")
    )
    marked = rows.join(firsts.select("place", F.lit(True).alias("first")), "place", "left")
    return marked.select("conv_id", "place", "initial", fault.alias("fault"))


def _stretches(faults: DataFrame) -> DataFrame:
    """conv_id, start (the first place), codes and initials of up to 128 turns in a row."""
    initial = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("x")
    code = F.when(F.col("fault") == "truncated", F.upper(initial)).when(F.col("fault").isNotNull(), "-").otherwise(initial)
    turn = F.struct("place", code.alias("code"), initial.alias("initial"))
    grouped = faults.groupBy("conv_id", F.shiftright("place", STRETCH_BITS)).agg(F.sort_array(F.collect_list(turn)).alias("t"))
    return grouped.select(
        "conv_id", F.get("t.place", F.lit(0)).alias("start"),
        F.array_join("t.code", "").alias("codes"), F.array_join("t.initial", "").alias("initials"),
    )


def _solved(stretches: DataFrame) -> DataFrame:
    """start, cost, illegal and states of each conversation's stretches: one row per conversation."""

    def options(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for codes in batch.column(1).to_pylist():
                edits = stretch_edits(codes)
                # Equal costs are told apart by the letters' order alone, so their rank will do.
                rank = {letters: n for n, letters in enumerate(sorted({letters for _, letters in edits.values()}))}
                found.append([
                    {"first": a, "last": b, "cost": cost, "place": rank[letters]} for (a, b), (cost, letters) in edits.items()
                ])
            kind = pa.list_(pa.struct([(name, pa.int32()) for name in ("first", "last", "cost", "place")]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], names=["s", "options"])

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            costs, states = [], []
            for row in batch.column(1).to_pylist():
                cost, pairs = _best_states([stretch["options"] for stretch in row])
                costs.append(cost)
                states.append([
                    {"start": stretch["s"]["start"], "first": a, "last": b, "ends": n == len(row)}
                    for n, (stretch, (a, b)) in enumerate(zip(row, pairs), 1)
                ])
            kind = pa.list_(pa.struct([("start", pa.int64()), ("first", pa.int32()), ("last", pa.int32()), ("ends", pa.bool_())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(costs, pa.int64()), pa.array(states, kind)], names=["conv", "cost", "states"]
            )

    conv = stretches.schema["conv_id"].dataType.simpleString()
    kept_columns = stretches.select(F.struct("conv_id", "start").alias("s"), "codes")
    listed = kept_columns.mapInArrow(
        options, f"s struct<conv_id:{conv},start:bigint>, options array<struct<first:int,last:int,cost:int,place:int>>"
    )
    talks = listed.groupBy("s.conv_id").agg(F.sort_array(F.collect_list(F.struct(F.struct("s.start").alias("s"), "options"))).alias("t"))
    schema = f"conv struct<conv_id:{conv}>, cost bigint, states array<struct<start:bigint,first:int,last:int,ends:boolean>>"
    return talks.select(F.struct("conv_id").alias("conv"), "t").mapInArrow(chosen, schema).select("conv.conv_id", "cost", "states")


def _edits(stretches: DataFrame, solved: DataFrame) -> DataFrame:
    """conv_id, start and the edits of each stretch: letter, role (null if unchanged) and place (null if inserted)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("letter", pa.string()), ("role", pa.string()), ("place", pa.int64())]))
        for batch in batches:
            found = []
            for row in batch.column(1).to_pylist():
                letters = stretch_edits(row["codes"])[row["first"], row["last"]][1]
                place, state, edits = row["start"], row["first"], []
                for letter in letters + (_ENDING[row["last"]] if row["ends"] else ""):
                    needed = _NEEDED[state]
                    role = _ROLE[needed] if letter in (REROLE, INSERT) else None
                    edits.append({"letter": letter, "role": role, "place": None if letter == INSERT else place})
                    if letter != DELETE:
                        own = row["codes"][place - row["start"]].lower() if letter == KEEP else needed
                        state = _AFTER[state, own]
                    place += letter != INSERT
                found.append(edits)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], names=["s", "edits"])

    conv = stretches.schema["conv_id"].dataType.simpleString()
    rows = stretches.join(solved.select(F.inline("states")), "start").select(
        F.struct("conv_id", "start").alias("s"), F.struct("codes", "start", "first", "last", "ends").alias("row")
    )
    schema = f"s struct<conv_id:{conv},start:bigint>, edits array<struct<letter:string,role:string,place:bigint>>"
    return rows.mapInArrow(run, schema).select("s.*", "edits")


def _with_texts(edits: DataFrame, placed: DataFrame) -> DataFrame:
    """The turns that remain: conv_id, start, step (their order), role and text."""
    steps = edits.select("conv_id", "start", F.posexplode("edits").alias("step", "e")).where(F.col("e.letter") != DELETE)
    # Inserted turns get keys of their own, spread like any other.
    key = F.coalesce("e.place", -1 - F.col("start") - F.col("step"))
    texts = placed.select(F.col("place").alias("key"), F.col("role").alias("own"), "text")
    return steps.withColumn("key", key).join(texts, "key", "left").select(
        "conv_id", "start", "step", F.coalesce("e.role", "own").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The turns of all conversations after their repair: conv_id, role and text, in the order of start and step."""
    placed = placed_turns(turns)
    stretches = written(_stretches(turn_faults(placed)), "stretches")
    return _with_texts(_edits(stretches, _solved(stretches)), placed)


def text_digests(repaired: DataFrame) -> DataFrame:
    """conv_id and the SHA-256 of its ``role:text`` lines; texts pass by one after the other and are not gathered."""
    conv = repaired.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, digest = None, None
        for batch in batches:
            done = []
            for key, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if digest is not None and key == now:
                    digest.update(b"\n")
                else:
                    if digest is not None:
                        done.append((now, digest.hexdigest()))
                    now, digest = key, hashlib.sha256()
                digest.update(line.encode())
            yield rows(done, batch.schema.field(0).type)
            kind = batch.schema.field(0).type
        if digest is not None:
            yield rows([(now, digest.hexdigest())], kind)

    def rows(done: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        columns = [pa.array([key for key, _ in done], kind), pa.array([value for _, value in done], pa.string())]
        return pa.RecordBatch.from_arrays(columns, names=["conv", "repaired_sha256"])

    lines = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "start", "step").select(
        F.struct("conv_id").alias("conv"), F.concat("role", F.lit(":"), "text").alias("line")
    )
    return lines.mapInArrow(run, f"conv struct<conv_id:{conv}>, repaired_sha256 string").select("conv.conv_id", "repaired_sha256")


def _illegal_pairs() -> Column:
    """Neighbouring initials of a conversation that no well-formed one has."""
    initials = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("start", "initials"))), lambda s: s["initials"]), "")
    # Every pair is looked at: one that follows may begin with the turn that ends this one.
    return F.length(initials) - 1 - F.regexp_count(initials, F.lit("s(?=u)|u(?=a)|a(?=u)"))


def audited_conversations(turns: DataFrame) -> DataFrame:
    """Faults, least repair cost, edit letters and digest of every conversation.

    Columns conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired_sha256.
    """
    placed = placed_turns(turns)
    faults = written(turn_faults(placed), "turn-faults")
    stretches = written(_stretches(faults), "stretches")
    solved = written(_solved(stretches), "repair-states")
    edits = written(_edits(stretches, solved), "repair-edits")
    numbers = placed.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("bigint").alias("gaps")
    )
    of_kind = [F.count_if(F.col("fault") == kind).alias(kind) for kind in ("blank", "duplicate", "truncated")]
    in_order = F.sort_array(F.collect_list(F.struct("start", F.array_join("edits.letter", "").alias("letters"))))
    parts = [
        numbers,
        faults.groupBy("conv_id").agg(*of_kind),
        stretches.groupBy("conv_id").agg(_illegal_pairs().cast("bigint").alias("illegal")),
        solved.select("conv_id", "cost"),
        edits.groupBy("conv_id").agg(F.array_join(F.transform(in_order, lambda s: s["letters"]), "").alias("audit")),
        text_digests(_with_texts(edits, placed)),
    ]
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part, allowMissingColumns=True)
    names = [name for name in found.columns if name not in ("conv_id", "repaired_sha256")]
    empty = F.lit(hashlib.sha256().hexdigest())
    return found.groupBy("conv_id").agg(
        *[F.max(name).alias(name) for name in names], F.coalesce(F.max("repaired_sha256"), empty).alias("repaired_sha256")
    )
