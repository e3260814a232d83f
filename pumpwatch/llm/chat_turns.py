"""Conversations brought into a legal order of turns at least cost, and rendered for training.

A legal conversation is an optional system turn, then user and assistant turns in
alternation, the user first. Dynamic programming over that automaton decides for
each turn whether it opens a turn of its own role or another, first opens an empty
turn, or is merged into the turn before.

The costs of a stretch of turns form a small min-plus matrix (state before, state
after). Conversations are cut into segments of bounded length, whose matrices are
chained, so a conversation of any length spreads over tasks; only roles take part
in this, not texts.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumpwatch.plans.store import materialise

#: Turns in a segment, at most.
SEGMENT_TURNS = 1000
MERGE_SAME, MERGE_OTHER, RELABEL, RELABEL_UNKNOWN, INSERT = 1, 4, 3, 1, 2
#: States are the role of the open turn; "" is the beginning.
STATES = ("", "system", "user", "assistant")
FOLLOWS = {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
#: States in which a conversation may end.
FINAL = ("user", "assistant")
ALIASES = {"human": "user", "prompter": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}
_NEVER = 1 << 40


@lru_cache(maxsize=None)
def turn_options(role: str) -> dict[tuple[int, int], tuple[int, tuple[str, ...]]]:
    """(state before, state after) -> (cost, roles opened) of a turn with the given role, at least cost."""
    options: dict[tuple[int, int], tuple[int, tuple[str, ...]]] = {}

    def offer(before: str, after: str, cost: int, opened: tuple[str, ...]) -> None:
        key = (STATES.index(before), STATES.index(after))
        options[key] = min(options.get(key, (_NEVER, ())), (cost, opened))

    def named(new: str) -> int:
        return 0 if new == role else RELABEL if role in STATES else RELABEL_UNKNOWN

    for before in STATES:
        if before:
            offer(before, before, MERGE_SAME if before == role else MERGE_OTHER, ())
        for new in FOLLOWS[before]:
            offer(before, new, named(new), (new,))
            for second in FOLLOWS[new]:
                offer(before, second, INSERT + named(second), (new, second))
    return options


def segment_costs(roles: list[str]) -> list[int]:
    """Least costs from each state before the roles to each state after them, row by row."""
    costs = [[0 if a == b else _NEVER for b in range(4)] for a in range(4)]
    for role in roles:
        options = turn_options(role)
        costs = [[min((row[a] + cost for (a, b), (cost, _) in options.items() if b == after), default=_NEVER)
                  for after in range(4)] for row in costs]
    return [min(cost, _NEVER) for row in costs for cost in row]


def best_turns(roles: list[str], first: int, last: int) -> list[tuple[str, ...]]:
    """Per turn, its role and then the roles opened at it, on the cheapest way from state ``first`` to ``last``."""
    costs, back = [0 if s == first else _NEVER for s in range(4)], []
    for role in roles:
        best = [min(((costs[a] + cost, a, opened) for (a, b), (cost, opened) in turn_options(role).items() if b == after),
                    default=(_NEVER, 0, ())) for after in range(4)]
        back.append(best)
        costs = [b[0] for b in best]
    out, state = [], last
    for best in reversed(back):
        _, before, opened = best[state]
        out.append((STATES[state], *opened))
        state = before
    return out[::-1]


def chain_states(matrices: list[list[int]]) -> list[tuple[int, int]]:
    """State before and after each segment on the cheapest way through the conversation."""
    costs, back = [0, _NEVER, _NEVER, _NEVER], []
    for matrix in matrices:
        best = [min((costs[a] + matrix[4 * a + b], a) for a in range(4)) for b in range(4)]
        back.append([a for _, a in best])
        costs = [cost for cost, _ in best]
    state = min(range(4), key=lambda s: (costs[s] + (0 if STATES[s] in FINAL else INSERT), s))
    out = []
    for before in reversed(back):
        out.append((before[state], state))
        state = before[state]
    return out[::-1]


def _cut_segments(most: int):
    """Number sorted turns within segments that end with their conversation or after ``most`` turns."""
    def number(batches):
        segment, place, conversation = TaskContext.get().partitionId() << 40, 0, object()
        for batch in batches:
            segments, places = [], []
            for own in batch.column("conv").to_pylist():
                if own != conversation or place == most:
                    segment, place, conversation = segment + 1, 0, own
                segments.append(segment)
                places.append(place)
                place += 1
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(segments, pa.int64()), pa.array(places, pa.int64())],
                                             names=[*batch.schema.names, "segment", "place"])
    return number


def _per_row(function, sources: list[str], keep: list[str], name: str, kind: pa.DataType):
    def run(batches):
        for batch in batches:
            values = [function(*row) for row in zip(*(batch.column(c).to_pylist() for c in sources))]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), pa.array(values, kind)], names=[*keep, name])
    return run


def repair_turns(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text", segment_turns: int = SEGMENT_TURNS) -> DataFrame:
    """Return (conv, turn, role, opened, rendered) per input turn, in a legal order of roles.

    ``role`` is the turn's role after the repair. ``opened`` lists the roles that
    start here; all but the last are empty turns, and none means that the text
    goes on in the turn before.
    ``rendered`` is the turn's part of the training text; the parts of a
    conversation in order of ``turn``, ties by role and text, make up its whole
    text. ``<|`` in a text becomes ``<\\|`` (and each ``<\\|`` gets one more backslash),
    so that no text can open or end a turn. Null texts are empty, null and unknown roles take whatever role is
    cheapest, rows without a conversation are one. Repeated rows are repeated
    turns. Other columns are not read.
    """
    spark = turns.sparkSession
    role = F.lower(F.trim(F.coalesce(F.col(role_col), F.lit("?"))))
    for alias, name in ALIASES.items():
        role = F.when(role == alias, name).otherwise(role)
    rows = turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"), role.alias("role"),
                        F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), r"<(\\*)\|", r"<\\$1|").alias("text"))
    rows = rows.withColumn("tie", F.xxhash64("role", "text"))
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    kinds = ", ".join(f"{c} {t}" for c, t in rows.dtypes)
    cut = materialise(spark, rows.repartitionByRange(partitions, "conv", "turn", "tie").sortWithinPartitions("conv", "turn", "tie")
                      .mapInArrow(_cut_segments(segment_turns), f"{kinds}, segment long, place long"), "turns")
    conv = dict(rows.dtypes)["conv"]
    roles = materialise(spark, cut.groupBy("conv", "segment").agg(
        F.array_sort(F.collect_list(F.struct("place", "role")))["role"].alias("roles")), "roles")  # SEGMENT_TURNS at most
    costs = roles.mapInArrow(_per_row(segment_costs, ["roles"], ["conv", "segment"], "costs", pa.list_(pa.int64())),
                             f"conv {conv}, segment long, costs array<long>")
    chains = (costs.groupBy("conv").agg(F.array_sort(F.collect_list(F.struct("segment", "costs"))).alias("s"))
              .select(F.col("s.segment").alias("segments"), F.col("s.costs").alias("costs")))
    states = chains.mapInArrow(_per_row(chain_states, ["costs"], ["segments"], "states", pa.list_(pa.list_(pa.int64()))),
                               "segments array<long>, states array<array<long>>")
    states = states.select(F.explode(F.arrays_zip("segments", "states")).alias("s"), "segments").select(
        F.col("s.segments").alias("segment"), F.col("s.states")[0].alias("first"), F.col("s.states")[1].alias("last"),
        (F.col("s.segments") == F.element_at("segments", -1)).alias("ends"))
    decided = (roles.join(states, "segment")
               .mapInArrow(_per_row(best_turns, ["roles", "first", "last"], ["segment", "first", "last", "ends"], "ways",
                                    pa.list_(pa.list_(pa.string()))),
                           "segment long, first long, last long, ends boolean, ways array<array<string>>"))
    placed = cut.join(decided, "segment").withColumn("way", F.get("ways", F.col("place").cast("int")))
    turn = placed.select("conv", "turn", "text", F.col("way")[0].alias("role"), F.slice("way", 2, 3).alias("opened"),
                         ((F.col("place") == 0) & (F.col("first") == 0)).alias("begins"),
                         (F.col("ends") & (F.col("place") == F.size("ways") - 1)).alias("closes"), "last")
    header = lambda name: F.concat(F.lit("<|"), name, F.lit("|>\n"))
    start = F.concat(F.when(F.col("begins"), "").otherwise("<|end|>\n"), F.array_join(F.transform("opened", header), "<|end|>\n"))
    # A conversation of nothing but a system turn gets an empty user turn.
    end = F.concat(F.lit("<|end|>\n"), F.when(F.col("last") == STATES.index("system"), "<|user|>\n<|end|>\n").otherwise(""))
    return turn.select("conv", "turn", "role", "opened", F.concat(
        F.when(F.size("opened") > 0, start).otherwise("\n"), "text", F.when(F.col("closes"), end).otherwise("")).alias("rendered"))


def conversation_turns(spark, folder: str) -> DataFrame:
    """Repair and render every conversation of ``folder``."""
    return repair_turns(spark.read.parquet(f"{folder}/conversations.parquet")).withColumnRenamed("conv", "conv_id")
