"""Running results over a stream's events by key, in event order, however late they arrive.

A fold goes through the events of one key in order: each event changes the running state
and may have a result, such as a wallet's score after a transaction. Spark's keyed state
store holds, per key and span of order, the events and the running state before the span.
New events re-run the fold from the first span they fall into, until the running state is what
it was before; earlier spans, and data that landed before, are never read again. What comes
out are changes: new results, corrected ones, and withdrawals of those that no longer hold.

So the results that stand after a batch depend on the events alone, not on batches,
arrival or restarts. A repeated event replaces its equal and changes nothing.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
EVENT_COLUMNS = ["position", "span", "mark", "payload"]
CHANGE_COLUMNS = ["position", "payload", "result", "former", "repeated"]
ARRIVED = "arrived"

# (running state, event, whether its mark is new) -> (running state, result or None)
Fold = Callable[[object, dict, bool], tuple[object, object]]


def position(*parts: Column) -> Column:
    """A text that sorts like the given longs and texts, null first."""
    return F.concat_ws("\u0001", *(F.coalesce(p, F.lit("")) for p in parts))


def sortable(number: Column) -> Column:
    """A long as text that sorts like the number."""
    return F.lpad(F.hex(number.cast("long").bitwiseXOR(F.lit(-(1 << 63)))), 16, "0")


class OrderedFold(StatefulProcessor):
    """The fold of one key. Entries of a span are kept by position as [payload, mark is
    new, result, had a result before]."""

    def __init__(self, fold: Fold, start: object, keys: list[str], echo: bool):
        self.fold, self.start, self.keys, self.echo = fold, json.dumps(start), keys, echo

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.spans = handle.getMapState("spans", "span long", "before string, entries string")
        self.newest = handle.getValueState("newest", "span long, after string, n_marks long")
        self.firsts = handle.getMapState("firsts", "mark string", "position string, span long")

    def close(self) -> None:
        pass

    def firsts_among(self, events: dict, n_marks: int) -> tuple[set[str], dict[str, int], int]:
        """The positions of events that are the first with their mark, those of earlier firsts
        that no longer are, with their spans, and how many marks the key has had."""
        if n_marks > 50 * len(events):
            known = {m: self.firsts.getValue((m,)) for m in {mark for _, mark, _ in events.values()} if m}
        else:
            known = {m: first for (m,), first in self.firsts.iterator()} if n_marks else {}
        now = dict(known)
        for at in sorted(events, reverse=True):
            span, mark, _ = events[at]
            if mark and (not now.get(mark) or at <= now[mark][0]):
                now[mark] = at, span
        changed = {mark: first for mark, first in now.items() if first and first != known.get(mark)}
        for mark, first in changed.items():
            self.firsts.updateValue((mark,), first)
        moved = {known[m][0]: int(known[m][1]) for m in changed if known.get(m)}
        added = sum(not known.get(m) for m in changed)
        return {first[0] for first in now.values() if first}, moved, n_marks + added

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        events = {at: (int(span), mark, payload) for batch in rows for at, span, mark, payload in zip(
            *(batch[c].tolist() for c in EVENT_COLUMNS))}
        newest = self.newest.get()
        firsts, moved, n_marks = self.firsts_among(events, int(newest[2]) if newest else 0)
        added: dict[int, dict] = {}
        for at, (span, _, payload) in events.items():
            added.setdefault(span, {})[at] = (payload, at in firsts)
        first, last = min(added), max([*added, *moved.values()])
        if newest is None or first > newest[0]:
            again = []
        elif first == newest[0]:
            again = [first]
        else:
            again = sorted(int(s) for s, in self.spans.keys() if s >= first)
        state = self.spans.getValue((again[0],))[0] if again else newest[1] if newest else self.start
        changes = []
        after = newest[:2] if newest else None
        for span in sorted({*again, *added}):
            before, known = state, self.spans.getValue((span,)) if span in again else None
            if known and span > last and known[0] == before:
                break
            entries = json.loads(known[1]) if known else {}
            changes += self.merge(entries, added.get(span, {}), moved)
            state = self.run(state, entries, changes)
            self.spans.updateValue((span,), (before, json.dumps(entries)))
        else:
            after = span, state
        self.newest.update((*after, n_marks))
        if changes:
            yield pd.DataFrame([(*key, *c) for c in changes],
                               columns=[*self.keys, *CHANGE_COLUMNS])

    def merge(self, entries: dict, new: dict, moved: dict) -> list[tuple]:
        """Put new events among the entries; withdraw the results of those they replace or remove."""
        gone = []
        for at in entries.keys() & moved.keys():
            entries[at][1] = False
        for at, (payload, is_new) in new.items():
            old = entries.pop(at, [None, False, None, False])
            if old[0] != payload and old[2] is not None:
                gone.append((at, old[0], None, json.dumps(old[2]), True))
            if self.echo and payload is not None and old[0] != payload:
                gone.append((at, payload, ARRIVED, None, False))
            if payload is not None:
                entries[at] = [payload, is_new, old[2] if old[0] == payload else None, old[3]]
        return gone

    def run(self, state: str, entries: dict, changes: list[tuple]) -> str:
        """Fold the entries in order and list those whose result changes."""
        now = json.loads(state)
        for at in sorted(entries):
            entry = entries[at]
            now, result = self.fold(now, json.loads(entry[0]), entry[1])
            if result != entry[2]:
                changes.append((at, entry[0], *(None if r is None else json.dumps(r) for r in (result, entry[2])),
                                entry[3]))
                entry[2:] = result, True
        return json.dumps(now)


def ordered_fold(events: DataFrame, keys: list[str], fold: Fold, start: object, echo: bool = False) -> DataFrame:
    """The changes of a fold's results: the keys, position, payload, result (JSON, null when
    withdrawn), the ``former`` result and ``repeated`` (the event had a result at some time before).
    With ``echo``, each new event also comes out once itself, with the result ARRIVED.

    ``events`` has text columns for the keys and position (from ``position``), the long
    ``span``, the text ``mark`` (null for none) and the event as JSON in ``payload``. An event
    without payload takes back the one at its position; such events can't have marks.
    """
    # Results live in the query's checkpoint, in a store that also holds state beyond memory.
    events.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    schema = ", ".join(f"{k} string" for k in keys) + ", position string, " \
             "payload string, result string, former string, repeated boolean"
    return events.select(*keys, *EVENT_COLUMNS).groupBy(*keys).transformWithStateInPandas(
        OrderedFold(fold, start, keys, echo), schema, "Update", "None")
