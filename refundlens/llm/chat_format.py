"""Recover speaker roles from raw chat transcripts and render them in one form.

Transcripts mark speakers in many ways, and not every turn is marked.  A hidden
Markov model reads each line's speaker marker and a few features of the line;
its states say who speaks and whether a turn begins.  The most likely sequence
of states (Viterbi) splits the transcript into turns.  The model's tables are
counts over labelled lines, taken by Spark.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refundlens.session import ship_package

ROLES = ("system", "user", "assistant")
#: Speaker markers at the start of a line, with the role that each one usually means.
MARKERS = {"system": ("system", "instructions", "context"), "user": ("user", "human", "question", "q", "customer"),
           "assistant": ("assistant", "ai", "bot", "answer", "a", "agent")}
_ROLE_OF = {word: role for role, words in MARKERS.items() for word in words}
_MARKER = re.compile(r"^\s*(?:#{1,4}\s*|<\|?|\[|\*\*)?(" + "|".join(sorted(_ROLE_OF, key=len, reverse=True)) + r")(?:\|?>|\]|\*\*:|:\*\*|:|\s*$)\s*", re.IGNORECASE)

#: State 2 * r begins a turn of role r, state 2 * r + 1 continues it.
STATES = 2 * len(ROLES)
_MARKS, _SHAPES = len(ROLES) + 1, 12


def read_line(line: str, after_blank: bool) -> tuple[int, str]:
    """The observation of a line (marker, length, ending, blank line before it) and the line without its marker."""
    found = _MARKER.match(line)
    mark = ROLES.index(_ROLE_OF[found[1].lower()]) + 1 if found else 0
    rest = line[found.end() :] if found else line
    size = 0 if len(rest) < 60 else 1 if len(rest) < 240 else 2
    return mark * _SHAPES + size * 4 + 2 * rest.rstrip().endswith("?") + after_blank, rest


@dataclass
class RoleModel:
    """Natural logs of start, transition and emission probabilities."""

    start: np.ndarray
    step: np.ndarray
    emit: np.ndarray

    def states(self, observed: list[int]) -> list[int]:
        """The most likely states of a transcript's lines."""
        best, back = self.start + self.emit[:, observed[0]], []
        for o in observed[1:]:
            reach = best[:, None] + self.step
            back.append(reach.argmax(0))
            best = reach.max(0) + self.emit[:, o]
        path = [int(best.argmax())]
        for pointers in reversed(back):
            path.append(int(pointers[path[-1]]))
        return path[::-1]


def _lines(text: str) -> Iterator[tuple[int, str]]:
    blank = True
    for line in text.split("\n"):
        if line.strip():
            yield read_line(line, blank)
        blank = not line.strip()


def _observe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count (previous state, state, observation) over labelled transcripts; -1 stands before the first line."""
    for batch in batches:
        counts: dict[tuple[int, int, int], int] = {}
        for turns in batch.column(0).to_pylist():
            before = -1
            for turn in turns or []:
                if turn["role"] not in ROLES:
                    continue
                state = 2 * ROLES.index(turn["role"])
                for observed, _ in _lines(turn["text"] or ""):
                    counts[before, state, observed] = counts.get((before, state, observed), 0) + 1
                    before, state = state, state | 1
        keys = np.array(list(counts), np.int32).reshape(-1, 3)
        yield pa.record_batch([*(pa.array(keys[:, k]) for k in range(3)), pa.array(list(counts.values()), pa.int64())], names=["before", "state", "seen", "n"])


def train(labelled: DataFrame) -> RoleModel:
    """Count the model's tables over all of ``labelled``: ``turns`` is an array of (role, text), markers included.

    One is added to every count, so without labelled rows every reading is equally likely.
    """
    ship_package(labelled.sparkSession)
    counts = (labelled.select("turns").mapInArrow(_observe, "before int, state int, seen int, n long")
              .groupBy("before", "state", "seen").agg(F.sum("n").alias("n")).collect())
    start, step, emit = np.ones(STATES), np.ones((STATES, STATES)), np.full((STATES, _MARKS * _SHAPES), 0.1)
    for row in counts:
        emit[row["state"], row["seen"]] += row["n"]
        if row["before"] < 0:
            start[row["state"]] += row["n"]
        else:
            step[row["before"], row["state"]] += row["n"]
    for role in range(len(ROLES)):  # a turn goes on only after a line of the same role
        others = [s for s in range(STATES) if s // 2 != role]
        start[2 * role + 1], step[others, 2 * role + 1] = 1e-9, 1e-9
    return RoleModel(*(np.log(t / t.sum(-1, keepdims=True)) for t in (start, step, emit)))


def parse(text: str | None, model: RoleModel) -> list[dict[str, str]]:
    """The turns of a transcript as role and text; blank texts have none."""
    lines = list(_lines(text or ""))
    turns: list[dict[str, str]] = []
    for state, (_, line) in zip(model.states([o for o, _ in lines]) if lines else [], lines):
        if state % 2 == 0 or not turns:
            turns.append({"role": ROLES[state // 2], "text": line.strip()})
        else:
            turns[-1]["text"] = f"{turns[-1]['text']}\n{line.rstrip()}".strip("\n")
    return turns


def format_chats(transcripts: DataFrame, model: RoleModel) -> DataFrame:
    """``transcripts`` (``transcript``; other columns are kept) with ``turns`` and ``formatted``.

    ``formatted`` renders each turn as ``<|role|>``, its text and ``<|end|>`` on
    lines of their own.  Null and blank transcripts have no turns and an empty rendering.
    """
    ship_package(transcripts.sparkSession)
    parsed = F.udf(partial(parse, model=model), "array<struct<role: string, text: string>>")
    rendered = F.transform("turns", lambda t: F.concat(F.lit("<|"), t["role"], F.lit("|>\n"), t["text"], F.lit("\n<|end|>\n")))
    return transcripts.withColumn("turns", parsed("transcript")).withColumn("formatted", F.array_join(rendered, ""))
