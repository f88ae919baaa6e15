"""Chat formatting with minimum-cost role repair.

A legal chat is an optional system message, then user and assistant messages
in turn, starting with the user.  Turns that break this are repaired: joined
to the message before, given another role, or preceded by an empty message.
Dynamic programming over the automaton of legal turns finds the cheapest
repair of the whole conversation.

Turns are sorted over the cluster, so one very long conversation spreads over
many tasks.  What a stretch of turns costs from each state to each other state
is a small table; the tables of the stretches of one conversation are chained
first, and then every stretch is repaired by itself between fixed states.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recflow.llm.staging import ordered

ROLES = ("system", "user", "assistant")
START = len(ROLES)  # the state before any message; the others are the last message's role
STATES = START + 1
NEXT = {START: (0, 1), 0: (1,), 1: (2,), 2: (1,)}  # roles that may follow
SCHEMA = ("conv_id long, turn long, role string, repaired_role string, action string, "
          "inserted_role string, rendered string")


@dataclass(frozen=True)
class RepairCosts:
    """What each change costs; a turn with an unknown role is relabelled at no cost.

    Instructions and answers never change places, whatever the costs: a model must not
    learn to say its own instructions, and another repair always exists.
    """

    merge: int = 2
    relabel: int = 3
    insert: int = 4


def _moves(costs: RepairCosts) -> dict[tuple[int, int], tuple[int, str, int | None]]:
    """Cost, action and inserted role of a message of a role after each state."""
    moves = {}
    for state in range(STATES):
        for role in range(len(ROLES)):
            if role in NEXT[state]:
                moves[state, role] = (0, "keep", None)
            elif role == state:
                moves[state, role] = (costs.merge, "merge", None)
            elif between := [m for m in NEXT[state] if role in NEXT[m]]:
                moves[state, role] = (costs.insert, "insert", between[0])
    return moves


def _relabelled(role: str | None, new: str, relabel: int) -> float:
    """Cost of giving a turn of ``role`` the role ``new``."""
    if role not in ROLES or role == new:
        return 0
    return relabel if "user" in (role, new) else np.inf


def _step(best: np.ndarray, role: str | None, moves: dict, relabel: int):
    """Best cost of each state after one more turn, and the state before."""
    after, before = np.full(STATES, np.inf), np.full(STATES, -1)
    for (state, new), (cost, _, _) in moves.items():
        total = best[state] + cost + _relabelled(role, ROLES[new], relabel)
        if total < after[new]:
            after[new], before[new] = total, state
    return after, before


def _conversations(rows: pd.DataFrame):
    """The stretches of ``rows`` that belong to one conversation."""
    rows = rows.sort_values("_place")
    ids = rows.conv_id.astype("Int64")
    new = ((ids != ids.shift()).fillna(True) & ~(ids.isna() & ids.isna().shift(fill_value=False)))
    new.iloc[0] = True
    return [(None if pd.isna(part.conv_id.iloc[0]) else int(part.conv_id.iloc[0]), part)
            for _, part in rows.groupby(new.cumsum(), sort=False)]


def _edge_costs(costs: RepairCosts):
    """Cost tables of a partition's first and last conversation, which may go on elsewhere."""
    moves = _moves(costs)

    def table(rows: pd.DataFrame) -> pd.DataFrame:
        parts = _conversations(rows)
        out = []
        for at in sorted({0, len(parts) - 1}):
            conv_id, turns = parts[at]
            grid = np.where(np.eye(STATES, dtype=bool), 0, np.inf)
            for role in turns.role:
                grid = np.array([_step(line, role, moves, costs.relabel)[0] for line in grid])
            out.append((int(rows._part.iloc[0]), at, conv_id, grid.ravel().tolist()))
        return pd.DataFrame(out, columns=["part", "at", "conv_id", "grid"])
    return table


def _fixed_states(edges: list) -> dict[tuple[int, int], tuple[int, int]]:
    """States before and after each stretch of the conversations that span partitions."""
    chains: list[list] = []
    for edge in sorted(edges, key=lambda e: (e.part, e.at)):
        if chains and chains[-1][-1].part < edge.part and chains[-1][-1].conv_id == edge.conv_id:
            chains[-1].append(edge)
        else:
            chains.append([edge])
    fixed = {}
    for chain in (c for c in chains if len(c) > 1):
        best, came = np.where(np.arange(STATES) == START, 0, np.inf), []
        for edge in chain:
            total = best[:, None] + np.array(edge.grid).reshape(STATES, STATES)
            came.append(total.argmin(axis=0))
            best = total.min(axis=0)
        state = int(best.argmin())
        for edge, before in zip(reversed(chain), reversed(came)):
            fixed[edge.part, edge.at] = (int(before[state]), state)
            state = int(before[state])
    return fixed


def _repair(costs: RepairCosts, fixed: dict, opening: str, closing: str):
    moves = _moves(costs)

    def repair(rows: pd.DataFrame) -> pd.DataFrame:
        part, out = int(rows._part.iloc[0]), []
        for at, (conv_id, turns) in enumerate(_conversations(rows)):
            first, last = fixed.get((part, at), (START, None))
            best, came = np.where(np.arange(STATES) == first, 0, np.inf), []
            for role in turns.role:
                best, before = _step(best, role, moves, costs.relabel)
                came.append(before)
            states = [int(best.argmin()) if last is None else last]
            for before in reversed(came):
                states.append(int(before[states[-1]]))
            states.reverse()
            for place, (turn, role, text) in enumerate(zip(turns.turn, turns.role, turns.text)):
                _, action, added = moves[states[place], states[place + 1]]
                new, text = ROLES[states[place + 1]], text if isinstance(text, str) else ""
                if action == "merge":
                    shown = "\n" + text
                else:
                    shown = "" if states[place] == START else closing
                    if added is not None:
                        shown += opening.format(role=ROLES[added]) + closing
                    shown += opening.format(role=new) + text
                if action == "keep" and role != new:
                    action = "relabel"
                out.append((conv_id, None if pd.isna(turn) else int(turn), role, new, action,
                            None if added is None else ROLES[added], shown))
        return pd.DataFrame(out, columns=[c.split()[0] for c in SCHEMA.split(", ")]).astype(
            {"conv_id": "Int64", "turn": "Int64"})
    return repair


def format_chats(conversations: DataFrame, costs: RepairCosts = RepairCosts(),
                 opening: str = "<|{role}|>\n", closing: str = "<|end|>\n") -> DataFrame:
    """Repair every conversation and render it.

    Needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored.  One row per turn, with the role it was given, the ``action``
    (``keep``, ``merge``, ``relabel`` or ``insert``), the role of an empty
    message put before it, and ``rendered``.  The rendered pieces of a
    conversation, in turn order and followed by ``closing``, are its text.
    Turns are ordered by ``turn`` (null last), then role and text; repeated
    rows are separate turns.  Turns without ``conv_id`` form one conversation.
    A null text is an empty message, and a null or unknown role takes any role.
    """
    line = ordered(conversations.select(F.col("conv_id").cast("long").alias("conv_id"),
                                        F.col("turn").cast("long").alias("turn"), "role", "text"),
                   [F.col("conv_id"), F.col("turn").asc_nulls_last(), F.col("role"),
                    F.col("text")], "turns")
    # Two small tables per partition, however many turns there are.
    edges = (line.select("_part", "_place", "conv_id", "role").groupBy("_part")
             .applyInPandas(_edge_costs(costs), "part int, at int, conv_id long, grid array<double>")
             .collect())
    return line.groupBy("_part").applyInPandas(
        _repair(costs, _fixed_states(edges), opening, closing), SCHEMA)


def formatted_chats(spark: SparkSession, tables: str) -> DataFrame:
    """Every turn of ``conversations``, repaired and rendered."""
    return format_chats(spark.read.parquet(os.path.join(tables, "conversations.parquet")))
