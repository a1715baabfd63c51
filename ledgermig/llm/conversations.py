"""Repair of conversations by the cheapest edits, found with an auction.

A sound conversation has the roles ``(system? (user assistant)+)?``. Each way to
turn given turns into a sound conversation is a path through a lattice: its
columns are the turns, its four rows what was said last, and its arcs the edits.
The auction algorithm for shortest paths holds a price for every node and one
path, which it extends over an arc that the prices make tight and contracts, at
a higher price, where there is none. At the end every arc of every shortest path
is tight, so that of all cheapest edits those are traced whose initials come first.

Long conversations are solved from their end in stretches: the prices at which a
stretch is entered are the prices at which the one before it is left.

Turns are ordered, compared and edited as rows spread over all tasks, so that one
conversation can hold any share of them. Only one letter a turn is brought
together to price a conversation, no more than its list of edits takes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermig.llm.steps import in_light_batches, sent_if_small, stored

START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
# What may follow: the turn to insert or to rename to, and the turns to keep by their initials.
FOLLOWS = (USER, USER, ASSISTANT, USER)
KEEPS = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
# Turns still to be inserted at the end of a conversation, and the price of one.
MISSING, INSERT, RENAME, DELETE, TRUNCATED = (0, 2, 1, 0), 2, 2, 3, 1
# One letter a turn: its role's initial (x: any other) and its fault.
SOUND, CUT, REPEATED, BLANK = "suax", "SUAX", "1234", "5678"
STRETCH = 16
NEVER = 1 << 60
# Turns whose letters are put in order at once: those with equal higher bits of their number.
PIECE_BITS = 14
WHITE = r"[ \t-\r]"


def _edits(letter: str, state: int) -> list[tuple[str, int, int, int]]:
    """The edits possible at a turn as (initial, cost, state after it, turns used), by initial."""
    found = [("D", DELETE, state, 1), ("I", INSERT, FOLLOWS[state], 0)]
    if letter not in REPEATED + BLANK:
        extra = TRUNCATED if letter in CUT else 0
        if letter.lower() in KEEPS[state]:
            found.append(("K", extra, KEEPS[state][letter.lower()], 1))
        found.append(("R", RENAME + extra, FOLLOWS[state], 1))
    return found


EDITS = {letter: [_edits(letter, state) for state in range(4)] for letter in SOUND + CUT + REPEATED + BLANK}


@lru_cache(maxsize=1 << 15)
def _stretch(letters: str, leave: tuple[int, ...]) -> tuple[tuple[int, ...], tuple[tuple[str, int], ...]]:
    """For each state in which a stretch is entered: the least cost from there on, and the
    edits' initials with the state in which it is left, at the costs ``leave`` from there on."""
    count = len(letters)
    # Lower bounds that no arc exceeds: what every turn from here on costs at least.
    price = [list(leave)]
    for letter in reversed(letters):
        price.append([min(price[-1]) + min(edit[1] for state in EDITS[letter] for edit in state if edit[3])] * 4)
    price.reverse()
    for origin in range(4):
        path = [(0, origin)]
        while path[-1][0] < count:
            at, state = path[-1]
            cost, following = min((cost + price[at + used][to], (at + used, to)) for _, cost, to, used in EDITS[letters[at]][state])
            if price[at][state] < cost:
                price[at][state] = cost
                if len(path) > 1:
                    path.pop()
            else:
                path.append(following)
    return tuple(price[0]), tuple(_traced(letters, price, origin) for origin in range(4))


def _traced(letters: str, price: list[list[int]], origin: int) -> tuple[str, int]:
    """The first path over tight arcs through a stretch, by the edits' initials."""
    done, dead = [], set()
    path = [(0, origin)]
    while path[-1][0] < len(letters):
        at, state = path[-1]
        for name, cost, to, used in EDITS[letters[at]][state]:
            if price[at][state] == cost + price[at + used][to] and (at + used, to) not in dead:
                path.append((at + used, to))
                done.append(name)
                break
        else:
            dead.add(path.pop())
            done.pop()
    return "".join(done), path[-1][1]


def cheapest_edits(letters: str) -> tuple[int, str]:
    """The least cost of repairing a conversation and the initials of its edits in order
    (Delete, Insert, Keep, Rename). Of equally cheap repairs the first in ASCII order counts."""
    stretches = [letters[i:i + STRETCH] for i in range(0, len(letters), STRETCH)]
    leave, base, ways = tuple(INSERT * n for n in MISSING), 0, []
    for stretch in reversed(stretches):
        least = min(leave)
        base += least
        leave, way = _stretch(stretch, tuple(cost - least for cost in leave))
        ways.append(way)
    state, done = START, []
    for way in reversed(ways):
        edits, state = way[state]
        done.append(edits)
    return base + leave[START], "".join(done) + "I" * MISSING[state]


def edited_turns(letters: str, edits: str) -> list[list[tuple[str | None, bool]] | None]:
    """What becomes of each turn: null if it stays as it is, else the turns in its place as
    (role, with its own text), where a null role is its own. Turns inserted at the end follow the last turn."""
    found: list = []
    state, turns, at = START, [], 0
    for edit in edits:
        if at == len(letters):
            state = FOLLOWS[state]
            found[-1] = [*([(None, True)] if found[-1] is None else found[-1]), (ROLES[state], False)]
            continue
        if edit == "K":
            state = KEEPS[state][letters[at].lower()]
            turns.append((None, True))
        elif edit != "D":
            state = FOLLOWS[state]
            turns.append((ROLES[state], edit == "R"))
        if edit != "I":
            found.append(None if turns == [(None, True)] else turns)
            turns, at = [], at + 1
    return found


def _priced(pieces: pd.Series) -> pd.DataFrame:
    """Faults and repair of conversations given as pieces of (number of the first turn, letters)."""
    out = []
    for parts in pieces:
        letters = "".join(part["letters"] for part in parts)
        cost, edits = cheapest_edits(letters)
        numbers = (part["row"] + i for part in parts for i in range(len(part["letters"])))
        changed = [(row, turns) for row, turns in zip(numbers, edited_turns(letters, edits)) if turns is not None]
        roles = letters.translate(str.maketrans(CUT + REPEATED + BLANK, SOUND * 3))
        illegal = sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(roles, roles[1:])))
        out.append((*[sum(map(letters.count, kind)) for kind in (BLANK, REPEATED, CUT)], illegal, cost, edits, changed))
    return pd.DataFrame(out, columns=["blank", "duplicate", "truncated", "illegal", "cost", "audit", "changed"])


PRICED = ("blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "changed array<struct<row long, turns array<struct<role string, own boolean>>>>")


def _letter(initial: Column, fault: str) -> Column:
    return F.translate(initial, SOUND, fault)


def priced_conversations(turns: DataFrame, id_col: str = "conv_id") -> tuple[DataFrame, DataFrame]:
    """The turns in order with their number ``row``, and for each conversation its faults and cheapest repair."""
    rows = turns.select(F.col(id_col).alias("id"), F.col("turn"), *[
        F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")])
    # Numbers that follow the order, dealt out without bringing a conversation together.
    ordered = (in_light_batches(rows).withColumn("place", F.monotonically_increasing_id())
               .orderBy("id", F.col("turn").asc_nulls_first(), "place").drop("place"))
    numbered = stored(ordered.withColumn("row", F.monotonically_increasing_id()))
    said = numbered.select("id", "row", F.substring("role", 1, 1).alias("initial"),
                           F.sha2(F.to_json(F.struct("id", "role", "text")), 256).alias("said"),
                           F.col("text").rlike(rf"\A{WHITE}*\z").alias("blank"),
                           F.col("text").rlike(rf"[.!?]{WHITE}*\z").alias("ended"))
    repeats = sent_if_small(said.groupBy("said").agg(F.min("row").alias("first"), F.count("*").alias("times"))
                            .where("times > 1").drop("times"))
    initial = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("x")
    letter = (F.when(F.col("blank"), _letter(initial, BLANK))
              .when(F.col("row") > F.col("first"), _letter(initial, REPEATED))
              .when(~F.col("ended"), _letter(initial, CUT)).otherwise(initial))
    lettered = said.join(repeats, "said", "left").select("id", "row", letter.alias("letter"))
    pieces = lettered.groupBy("id", F.shiftright("row", PIECE_BITS).alias("piece")).agg(
        F.min("row").alias("row"), F.array_sort(F.collect_list(F.struct("row", "letter"))).alias("letters"))
    pieces = pieces.select("id", "row", F.array_join(F.col("letters.letter"), "").alias("letters"))
    whole = pieces.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("row", "letters"))).alias("pieces"))
    return numbered, stored(whole.select("id", F.pandas_udf(_priced, PRICED)("pieces").alias("found")).select("id", "found.*"))


def _repaired(numbered: DataFrame, priced: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: ``id``, ``row`` and ``part``, which order them, ``turn``, ``role``, ``text``."""
    changed = sent_if_small(priced.select(F.inline("changed")))
    kept = F.array(F.struct(F.lit(None).cast("string").alias("role"), F.lit(True).alias("own")))
    rows = numbered.join(changed, "row", "left").select(
        "id", "row", "turn", "role", "text", F.posexplode(F.coalesce("turns", kept)).alias("part", "as"))
    return rows.select("id", "row", "part", "turn", F.coalesce("as.role", "role").alias("role"),
                       F.when(F.col("as.own"), F.col("text")).otherwise("").alias("text"))


def repair_conversations(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """The repaired conversations: ``id_col``, ``place`` (ascending in a conversation, with
    gaps), ``turn`` (that of the turn beside it for an inserted one), ``role`` and ``text``.

    ``turns`` holds ``id_col``, ``turn``, ``role`` and ``text``. Turns follow each other by
    ``turn``, null first, equal ones in the order of the table. A null role or text counts
    as one space. Blank and repeated turns go. A conversation of which nothing can stay has no rows.
    """
    place = F.struct("row", "part").alias("place")
    return _repaired(*priced_conversations(turns, id_col)).select(F.col("id").alias(id_col), place, "turn", "role", "text")


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each conversation's lines, which come in order; only the digest is held."""
    key = digest = None
    for batch in batches:
        done = []
        for one, line in zip(batch["key"], batch["line"]):
            if one == key:
                digest.update(b"\n")
            else:
                if digest:
                    done.append((key, digest.hexdigest()))
                key, digest = one, hashlib.sha256()
            digest.update(line.encode())
        yield pd.DataFrame(done, columns=["key", "sha256"])
    if digest:
        yield pd.DataFrame([(key, digest.hexdigest())], columns=["key", "sha256"])


def conversation_report(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """One row per conversation: its faults, and the cheapest repair.

    ``gaps`` counts the numbers missing between its turns. Each turn counts for its first
    fault: ``blank``, ``duplicate`` (role and text said earlier) or ``truncated`` (no full
    stop, question or exclamation mark at the end). ``illegal`` counts neighbours whose roles can't
    follow each other. ``cost`` and ``audit`` are the repair's price and its edits'
    initials, ``repaired_sha256`` the digest of the repaired ``role:text`` lines.
    An empty table gives no rows; odd values count as in ``repair_conversations``.
    """
    numbered, priced = priced_conversations(turns, id_col)
    number = F.col("turn").cast("decimal(38,0)")
    gaps = numbered.groupBy("id").agg(F.coalesce(
        F.max(number) - F.min(number) + 1 - F.countDistinct("turn"), F.lit(0)).cast("long").alias("gaps"))
    key = F.to_json(F.struct("id")).alias("key")
    lines = _repaired(numbered, priced).select(key, "row", "part", F.concat_ws(":", "role", "text").alias("line"))
    digests = (lines.repartition("key").sortWithinPartitions("key", "row", "part").select("key", "line")
               .mapInPandas(_digests, "key string, sha256 string"))
    found = priced.drop("changed").withColumn("key", key).join(gaps.select(key, "gaps"), "key").join(digests, "key", "left")
    return found.select(F.col("id").alias(id_col), "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
                        F.coalesce("sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"))
