"""A small made-up alarm/inventory sequence covering the keying and join rules.

All payloads are invented for the tests. Rows are (side, value); ts and offset
increase with the row number, all in partition 0.
"""

import datetime as dt

ROWS = [
    ("fact", '{"id":1,"alarmedObjectId":"r1/p1"}'),
    ("dim", '{"topology":{"HOSTNAME":"r1"},"device":{"id":"A"},"general":{"VENDOR":"v1"}}'),
    ("fact", '{"id":3,"alarmedObjectId":"R1/p1/x"}'),
    ("dim", '{"topology":{"HOSTNAME":"R1"},"device":{"id":"B"},"extra":[1,"2"]}'),
    ("fact", '{"id":5,"alarmedObjectId":"r1/","enrichment":7,"Enrichment":8,"n":null}'),
    ("dim", '{"topology":{"hostname":"r2"}}'),
    ("fact", '{"id":7,"alarmedObjectId":"r2/p"}'),
    ("dim", '{"topology":{"HOSTNAME":null}}'),
    ("dim", None),
    ("fact", "{bad"),
    ("fact", "[1]"),
    ("fact", '{"id":12}'),
    ("dim", '{"topology":{"HOSTNAME":""},"device":{"id":"E"}}'),
    ("fact", '{"id":14,"alarmedObjectId":"/p"}'),
    ("fact", '{"id":15,"alarmedObjectId":" r1/p"}'),
    ("dim", '{"topology":{"HOSTNAME":"r3/a"},"device":{"id":"C"}}'),
    ("fact", '{"id":17,"alarmedObjectId":"r3/a"}'),
    ("fact", '{"id":18,"alarmedObjectId":"r1/p","x":{"enrichment":1}}'),
    ("fact", '{"id":18,"alarmedObjectId":"r1/p","x":{"enrichment":1}}'),
    ("fact", '{"id":20,"alarmedObjectId":"r1"}'),
    ("fact", '{"id":21,"alarmedObjectId":null}'),
    ("fact", '{"id":22,"alarmedObjectId":5}'),
    ("dim", '{"topology":{"HOSTNAME":5}}'),
]

# Row number -> expected outcome: ('hit', dimension row), 'miss', or a reject reason.
EXPECTED = {
    1: "miss", 2: "stored", 3: ("hit", 2), 4: "stored", 5: ("hit", 4), 6: "key_missing",
    7: "miss", 8: "key_null", 9: "malformed", 10: "malformed", 11: "malformed",
    12: "key_missing", 13: "stored", 14: ("hit", 13), 15: "miss", 16: "stored", 17: "miss",
    18: ("hit", 4), 19: ("hit", 4), 20: "no_delimiter", 21: "key_null",
    22: "key_not_string", 23: "key_not_string",
}

BASE = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def feed_rows(rows=ROWS, start: int = 1):
    """(inventory rows, alarm rows) as feed tuples."""
    inv, alarms = [], []
    for i, (side, value) in enumerate(rows, start=start):
        topic = "inv.device.snapshot" if side == "dim" else "fm.alarm.events"
        row = (topic, 0, 1000 + i, BASE + dt.timedelta(seconds=i), None, value)
        (inv if side == "dim" else alarms).append(row)
    return inv, alarms
