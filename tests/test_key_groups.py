"""Stateful processors that handle many hosts in one call."""

import pandas as pd
from tidemark.streaming.waiting import PatientProcessor


class Lookup(dict):
    """Map state in memory."""

    updateValue = dict.__setitem__
    getValue = dict.get

    def exists(self):
        return bool(self)

    def getMapState(self, *_):
        return self


def _rows(*rows):
    # Made-up messages: (key, side, offset, seconds, payload), all of one partition.
    df = pd.DataFrame(rows, columns=["key", "side", "offset", "ts", "payload"])
    return df.assign(topic="t", partition=0, ts=pd.to_datetime(df["ts"], unit="s"))


class Handle:
    """State and timers of one group in memory."""

    def __init__(self):
        self.versions, self.facts, self.timers = Lookup(), [], []
        self.registerTimer = self.timers.append

    def getMapState(self, *_):
        return self.versions

    def getListState(self, *_):
        return self

    def exists(self):
        return bool(self.facts)

    def get(self):
        return list(self.facts)

    def appendList(self, rows):
        self.facts += rows

    def put(self, rows):
        self.facts = rows

    def clear(self):
        self.facts = []

    def getCurrentProcessingTimeInMs(self):
        return 1


def test_waiting_hosts_of_a_group_are_matched_apart():
    handle = Handle()

    def trigger(due, *rows):
        processor = PatientProcessor(due, "none")
        processor.init(handle)
        assert not list(processor.handleInputRows((0, 0), iter([_rows(*rows).assign(at=[r[3] for r in rows])]), None))
        out = list(processor.handleExpiredTimer((0, 0), handle, None))
        return {(r.key, r.offset): r.value for part in out for r in part.itertuples()}

    assert trigger(4, ("a", 1, 1, 5, "x"), ("b", 0, 2, 1, "B"), ("b", 1, 3, 4, "y"), ("c", 1, 4, 4, "z")) == {("b", 3): "yB}", ("c", 4): "znone}"}
    assert trigger(9, ("a", 0, 5, 5, "A"), ("b", 0, 6, 3, "late"), ("b", 1, 7, 2, "u"), ("b", 1, 8, 3, "v")) == {
        ("a", 1): "xA}", ("b", 7): "uB}", ("b", 8): "vlate}"}
    assert len(handle.timers) == 2 and not handle.facts
