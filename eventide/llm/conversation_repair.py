"""Repair of broken conversations with the cheapest edits.

A sound conversation is empty, or an optional system turn and then pairs of a
user and an assistant turn. Each turn becomes one letter for its role and
fault, and each conversation a signature of such letters. Signatures are sorted
from their end, so those with a common ending follow each other and share its
nodes, as in an automaton minimised over suffixes. For every node and every
state of the grammar, the cheapest edits of the turns that follow are found
once and serve all conversations with that ending.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

BLANKS = " \t\n\v\f\r"
SENTENCE_ENDS = (".", "!", "?")
#: Initials of roles that may follow each other.
LEGAL_PAIRS = ("su", "ua", "au")

#: What the edits cost. A truncated turn that stays costs more, whether kept or with another role.
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5

# Where a conversation stands, by its last turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The states that a turn of each role leads to.
FOLLOWS = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
#: The state after an inserted or rewritten turn; no edit makes a system turn.
MADE = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: The letter of a turn that has to go. Others have their role's initial, in upper case if truncated.
SURPLUS, OTHER_ROLE = "x", "o"

EDITS = "cost long, audit string, turns array<struct<at: int, role: string>>"


class Way(NamedTuple):
    """The cheapest edits from one node and state: the letters up to the next turn's end, then the rest of another way."""

    cost: int
    letters: str
    #: Place of the following edits among those of the next node, in text order.
    follower: int
    state: int


class Node(NamedTuple):
    """The turns from one place to the end: a way and its place in text order for each state."""

    ways: list[Way]
    ranks: list[int]


def node(ways: list[Way]) -> Node:
    texts = [(w.letters, w.follower) for w in ways]
    order = sorted(set(texts))
    return Node(ways, [order.index(t) for t in texts])


#: After the last turn, inserted turns alone complete the last pair.
END = node([Way(0, "", 0, START), Way(2 * INSERT, "II", 0, ASSISTANT), Way(INSERT, "I", 0, ASSISTANT), Way(0, "", 0, ASSISTANT)])


def before(turn: str, rest: Node) -> Node:
    """The node of ``turn`` followed by the turns of ``rest``."""

    def way(letter: str, cost: int, state: int) -> Way:
        return Way(cost + rest.ways[state].cost, letter, rest.ranks[state], state)

    direct = []
    for state in range(4):
        ways = [way("D", DELETE, state)]
        if turn != SURPLUS:
            stays = TRUNCATED if turn.isupper() else 0
            ways.append(way("R", REROLE + stays, MADE[state]))
            if state in (follows := FOLLOWS.get(turn.lower(), {})):
                ways.append(way("K", stays, follows[state]))
        direct.append(min(ways))
    best = []
    for state in range(4):
        ways, after = [direct[state]], state
        for inserted in (1, 2):  # a third turn leads back to the state after the first
            after = MADE[after]
            w = direct[after]
            ways.append(w._replace(cost=w.cost + inserted * INSERT, letters="I" * inserted + w.letters))
        best.append(min(ways))
    return node(best)


class SuffixAutomaton:
    """Finds the cheapest edits of signatures that come sorted from their end; holds the nodes of one signature."""

    def __init__(self) -> None:
        self.ending = ""
        self.nodes = [END]

    def edits(self, ending: str) -> tuple[int, str, list[dict]]:
        """Cost, edits and remaining turns of the conversation whose signature, read backwards, is ``ending``."""
        shared = 0
        for a, b in zip(ending, self.ending):
            if a != b:
                break
            shared += 1
        del self.nodes[shared + 1 :]
        for turn in ending[shared:]:
            self.nodes.append(before(turn, self.nodes[-1]))
        self.ending = ending
        state, audit, turns = START, [], []
        for at, here in enumerate(reversed(self.nodes)):
            way = here.ways[state]
            audit.append(way.letters)
            for letter in way.letters:
                if letter == "K":
                    turns.append({"at": at, "role": None})
                elif letter != "D":
                    state = MADE[state]
                    turns.append({"at": None if letter == "I" else at, "role": ROLES[state]})
            state = way.state
        return self.nodes[-1].ways[START].cost, "".join(audit), turns


def cheapest_edits(endings: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    automaton = SuffixAutomaton()
    for batch in endings:
        yield pd.DataFrame([automaton.edits(e) for e in batch], columns=["cost", "audit", "turns"])


def _count(items: Column, holds) -> Column:
    return F.size(F.filter(items, holds)).cast("long")


def repaired(turns: DataFrame) -> DataFrame:
    """Repair the conversations of ``turns (conv_id, turn, role, text)``; one row each.

    Turns are ordered by ``turn``, nulls first, then by role and text. A turn's
    first fault counts: ``blank``, ``duplicate`` (role and text seen before) or
    ``truncated`` (no sentence end). ``gaps`` counts missing turn numbers,
    ``illegal`` neighbouring roles that may not follow each other. ``cost`` is
    that of the cheapest edits and ``audit`` their initials (Keep, Rerole,
    Delete, Insert), ties going to the first in text order. ``repaired`` lists
    the role and text of the turns that result.

    Null roles and texts count as empty. A null ``conv_id`` is a conversation of
    its own. A conversation has to fit in memory, since its repaired text does.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text")).repartition("conv_id")
    # The hash sorts first, so that texts are compared only where it is equal.
    same = W.partitionBy("conv_id", F.xxhash64("role", "text"), "role", "text").orderBy("turn")
    visible = F.trim("text", F.lit(BLANKS))
    fault = (
        F.when(visible == "", "blank")
        .when(F.row_number().over(same) > 1, "duplicate")
        .when(~F.right(visible, F.lit(1)).isin(*SENTENCE_ENDS), "truncated")
    )
    conversations = (
        rows.withColumn("fault", fault)
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text", "fault"))).alias("turns"))
    )

    def initial(turn: Column) -> Column:
        return F.left(turn["role"], F.lit(1))

    def letter(turn: Column) -> Column:
        known = F.when(initial(turn).isin(*FOLLOWS), initial(turn)).otherwise(OTHER_ROLE)
        return (
            F.when(turn["fault"] == "truncated", F.upper(known)).when(turn["fault"].isNotNull(), SURPLUS).otherwise(known)
        )

    all_turns = F.col("turns")
    numbers = F.array_distinct(F.array_compact(all_turns["turn"]))
    signed = conversations.withColumn("ending", F.reverse(F.array_join(F.transform(all_turns, letter), "")))
    # With the id, so that a signature shared by many conversations is spread over tasks.
    sorted_by_ending = signed.repartitionByRange("ending", "conv_id").sortWithinPartitions("ending", "conv_id")
    edited = sorted_by_ending.withColumn("edits", F.pandas_udf(cheapest_edits, EDITS)("ending"))

    def resulting(turn: Column) -> Column:
        old = F.get(all_turns, turn["at"])
        return F.struct(F.coalesce(turn["role"], old["role"]).alias("role"), F.coalesce(old["text"], F.lit("")).alias("text"))

    def with_fault(name: str) -> Column:
        return _count(all_turns, lambda turn: turn["fault"] == name).alias(name)

    def misplaced(turn: Column, i: Column) -> Column:
        return (i > 0) & ~F.concat(initial(F.get(all_turns, i - 1)), initial(turn)).isin(*LEGAL_PAIRS)

    return edited.select(
        "conv_id",
        F.coalesce(F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(numbers), F.lit(0)).cast("long").alias("gaps"),
        *[with_fault(name) for name in ("blank", "duplicate", "truncated")],
        _count(all_turns, misplaced).alias("illegal"),
        "edits.cost",
        "edits.audit",
        F.transform("edits.turns", resulting).alias("repaired"),
    )


def as_text(turns: Column) -> Column:
    """Turns as lines of ``role:text``."""
    return F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
