"""Find and repair faults in conversations at the least cost.

A turn can be blank, a repeat of an earlier one, or cut off before its end.
``repair_conversations`` decides for every turn whether to keep it, change its
role or delete it, and where to insert an empty turn, so that roles read as an
optional system turn followed by user and assistant in alternation.  Among the
cheapest repairs it takes the one whose edits come first in ASCII order.

The repair is found by depth-first branch and bound.  Its nodes are pairs of
the next turn and the role before it, its branches the edits.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Costs of the edits; a turn that is kept or changed although it is cut off costs CUT_OFF more.
RENAME, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3

_SPACE = " \t\n\x0b\x0c\r"
# What was written last: nothing, or a turn of the system, the user or the assistant.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
# The role that may follow, by what was written last.
_FOLLOWS = {("s", _START): _SYSTEM, ("u", _START): _USER, ("u", _SYSTEM): _USER, ("u", _ASSISTANT): _USER,
            ("a", _USER): _ASSISTANT}
# What an inserted or changed turn becomes: the user's or, after one of those, the assistant's.
_NEXT = (_USER, _USER, _ASSISTANT, _USER)
_COMPLETE = (_START, _ASSISTANT)


def _surcharge(code: str) -> int:
    """Least cost of any edit to a turn beyond what it costs to keep it."""
    return min(RENAME, DELETE - (CUT_OFF if code.isupper() else 0))


def _branches(codes: str, i: int, last: int) -> list[tuple[str, int, int, int]]:
    """Edits possible at a node in ASCII order: letter, cost, next turn, role written last."""
    found = []
    if i < len(codes):
        found.append(("D", DELETE, i + 1, last))
    found.append(("I", INSERT, i, _NEXT[last]))
    if i < len(codes) and codes[i] != "x":
        cut_off = CUT_OFF if codes[i].isupper() else 0
        role = _FOLLOWS.get((codes[i].lower(), last))
        if role is not None:
            found.append(("K", cut_off, i + 1, role))
        found.append(("R", RENAME + cut_off, i + 1, _NEXT[last]))
    return found


def suffix_bounds(codes: str) -> list[list[int]]:
    """Costs that no repair of ``codes[i:]`` can avoid, for each ``i`` and each role before it.

    Every blank or repeated turn is deleted and every other one that is cut
    off costs something.  Beyond that, each two neighbours that cannot stand
    side by side need an edit to one of them or a turn between them; such
    pairs are counted as long as they share no turn.
    """
    n = len(codes)
    free = [0] * (n + 2)  # bounds that know nothing of the role before
    bounds = [[0, INSERT, INSERT, 0]] * (n + 1)
    survivor, deleted = n, 0  # the next turn that need not be deleted, and what deletions before it cost
    for i in range(n - 1, -1, -1):
        code = codes[i]
        role, kept = code.lower(), CUT_OFF if code.isupper() else 0
        if code == "x":
            deleted += DELETE
            free[i] = free[i + 1] + DELETE
        else:
            free[i] = free[i + 1] + kept
            if role not in "ua" or (role == "u" and survivor == n):
                free[i] += _surcharge(code)
            elif survivor < n and codes[survivor].lower() == role:
                after = codes[survivor]
                free[i] = max(free[i], kept + deleted + (CUT_OFF if after.isupper() else 0) + free[survivor + 1]
                              + min(_surcharge(code), _surcharge(after)))
            survivor, deleted = i, 0
        bounds[i] = [0] * 4
        for last in (_SYSTEM, _USER, _ASSISTANT):
            if survivor == n:
                bounds[i][last] = deleted + bounds[n][last]
                continue
            after = codes[survivor]
            clash = deleted + (CUT_OFF if after.isupper() else 0) + _surcharge(after) + free[survivor + 1]
            bounds[i][last] = free[i] if (after.lower(), last) in _FOLLOWS else max(free[i], clash)
        # Before anything is written a system turn is welcome, so look one edit ahead.
        bounds[i][_START] = min(cost + bounds[at][last] for _, cost, at, last in _branches(codes, i, _START))
    return bounds


def cheapest_repair(codes: str) -> tuple[int, str]:
    """Cost and edits of the best repair.

    ``codes`` has a letter for each turn: ``x`` if it must be deleted, else the
    initial of its role (``o`` for others), as a capital if it is cut off.
    Edits are ``K``eep, ``R``ename, ``D``elete and ``I``nsert.
    """
    n = len(codes)
    bounds = suffix_bounds(codes)
    # The first incumbent follows the lowest bound without ever turning back.
    i, last, cost, audit = 0, _START, 0, ""
    while i < n or last not in _COMPLETE:
        edit, more, i, last = min(_branches(codes, i, last), key=lambda b: (b[1] + bounds[b[2]][b[3]], -b[2], b[0]))
        cost, audit = cost + more, audit + edit
    best = min((cost, audit), (DELETE * n, "D" * n))
    # Branches are taken in ASCII order, so what reaches a node later is better only if it is cheaper.
    reached: dict[tuple[int, int], int] = {}
    stack = [(0, "", 0, _START)]
    while stack:
        cost, audit, i, last = stack.pop()
        if reached.get((i, last), cost + 1) <= cost:
            continue
        if (cost + bounds[i][last], audit) > (best[0], best[1][:len(audit)]):
            continue
        reached[i, last] = cost
        if i == n and last in _COMPLETE:
            best = min(best, (cost, audit))
        for edit, more, at, role in reversed(_branches(codes, i, last)):
            if cost + more + bounds[at][role] <= best[0]:
                stack.append((cost + more, audit + edit, at, role))
    return best


def _sources(audit: str) -> list[int]:
    """For each turn of the repaired conversation, the place of the turn it was made from, or -1."""
    found, at = [], 0
    for edit in audit:
        if edit == "I":
            found.append(-1)
            continue
        if edit != "D":
            found.append(at)
        at += 1
    return found


_REPAIR = T.StructType([T.StructField("cost", T.LongType()), T.StructField("audit", T.StringType()),
                        T.StructField("sources", T.ArrayType(T.IntegerType()))])


@F.pandas_udf(_REPAIR)
def _repairs(codes: pd.Series) -> pd.DataFrame:
    # Most conversations are alike in their roles and faults.
    known = {c: cheapest_repair(c) for c in codes.unique()}
    found = [known[c] for c in codes]
    return pd.DataFrame({"cost": [c for c, _ in found], "audit": [a for _, a in found],
                         "sources": [_sources(a) for _, a in found]})


def _count(condition: Column) -> Column:
    return F.count(F.when(condition, 1))


def repair_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """One row per conversation: its faults, the cheapest repair and the repaired turns.

    Turns are read in the order of ``turn_col``, nulls first and ties by role
    and text.  A null role or text counts as one space, an empty role as an
    unknown one; turns with a null conversation id form a conversation.  Other
    columns are left out.

    Returns ``conv_col``; ``gaps``, the turn numbers missing between the first
    and the last; ``blank``, ``duplicate`` and ``truncated``, the turns by
    their first fault; ``illegal``, the neighbours whose roles cannot follow
    each other; ``cost``; ``audit``, the edits in order (see
    ``cheapest_repair``); and ``repaired``, an array of ``role`` and ``text``.

    A conversation is one example of training data, so its turns are gathered
    in one row and the longest must fit a task.
    """
    rows = turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).cast("bigint").alias("turn"),
                        F.coalesce(F.col(role_col), F.lit(" ")).alias("role"),
                        F.coalesce(F.col(text_col), F.lit(" ")).alias("text"))
    order = Window.partitionBy("conv").orderBy("turn", "role", "text")
    copies = Window.partitionBy("conv", "role", "text").orderBy("place")
    initial = F.substring("role", 1, 1)
    ending = F.right(F.rtrim("text", F.lit(_SPACE)), F.lit(1))
    fault = (F.when(ending == "", "blank").when(F.row_number().over(copies) > 1, "duplicate")
             .when(~ending.isin(".", "!", "?"), "truncated"))
    role_code = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    marked = (rows.withColumns({"place": F.row_number().over(order), "before": F.lag(initial).over(order),
                                "new_turn": ~F.col("turn").eqNullSafe(F.lag("turn").over(order))})
              .withColumn("fault", fault)
              .withColumn("code", F.when(F.col("fault").isin("blank", "duplicate"), "x")
                          .when(F.col("fault") == "truncated", F.upper(role_code)).otherwise(role_code)))
    found = marked.groupBy("conv").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - _count(F.col("new_turn") & F.col("turn").isNotNull()),
                   F.lit(0)).alias("gaps"),
        *[_count(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")],
        _count(~F.concat("before", initial).isin("su", "ua", "au")).alias("illegal"),
        F.array_sort(F.collect_list(F.struct("place", "code", "role", "text"))).alias("turns"))
    repair = found.withColumn("repair", _repairs(F.array_join("turns.code", "")))
    edits = F.translate("repair.audit", "D", "")
    sources = F.col("repair.sources")

    def written(source: Column, at: Column) -> Column:
        turn = F.get("turns", source)
        # An odd number of turns starts with the system's.
        alternate = F.when((at - F.size(sources)) % 2 == 0, "user").otherwise("assistant")
        return F.struct(F.when(F.substr(edits, at + 1, F.lit(1)) == "K", turn["role"]).otherwise(alternate).alias("role"),
                        F.coalesce(turn["text"], F.lit("")).alias("text"))

    return repair.select(F.col("conv").alias(conv_col), "gaps", "blank", "duplicate", "truncated", "illegal",
                         "repair.cost", "repair.audit", F.transform(sources, written).alias("repaired"))
