"""Column profiles, registry history and the refresh of a stored fact, on made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from touchline.sources.history import RegistryHistory
from touchline.sources.profile import column_profiles


def test_column_profiles(spark):
    columns = {
        "whole": ["-5", "007", "2147483647"], "wide": ["2147483648", "1", None], "part": ["1.5", "2", ""], "day": ["2024-02-29", "2023-01-01 00:00:00", "2024-02-29"],
        "no_day": ["2023-02-29", "2023-01-01", None], "blank": [" 1", "1", "1"], "line": ["1\n", "1", "1"], "case": ["a", "A", "á"], "gone": [None, "", ""], "dot": ["1.", "1", "1"]}
    rows = spark.createDataFrame(list(zip(*columns.values())), ", ".join(f"{c} string" for c in columns))
    found = {(r["table_name"], r["column_name"]): tuple(r)[2:] for r in column_profiles(spark, {"t": rows, "empty": rows.limit(0).select("day")}).collect()}
    assert found == {
        ("t", "whole"): (3, 0, 0, 3, "integer"), ("t", "wide"): (3, 1, 0, 2, "decimal"), ("t", "part"): (3, 0, 1, 2, "decimal"), ("t", "day"): (3, 0, 0, 2, "date"),
        ("t", "no_day"): (3, 1, 0, 2, "text"), ("t", "blank"): (3, 0, 0, 2, "text"), ("t", "line"): (3, 0, 0, 2, "text"), ("t", "case"): (3, 0, 0, 3, "text"),
        ("t", "gone"): (3, 1, 2, 0, None), ("t", "dot"): (3, 0, 0, 2, "text"), ("empty", "day"): (0, 0, 0, 0, None)}


def test_registry_history_keeps_every_state(spark, scratch):
    days = [dt.date(2024, 1, 1), dt.date(2024, 2, 1), dt.date(2024, 3, 1), dt.date(2024, 4, 1)]
    deliveries = [[("1", "x", None), ("2", "y", ""), ("3", "z", "")], [("1", "x", None), ("2", "y", None), (None, "n", "n")],
                  [("1", "x", None), ("2", "y", None), ("3", "z", "")], []]
    history = RegistryHistory(spark, f"{scratch}/registry", "id")
    frames = [spark.createDataFrame(rows, "id string, a string, b string") for rows in deliveries]
    assert [history.add(rows, day) for rows, day in zip(frames, days)] == [3, 2, 1, 3]
    assert history.add(frames[3], days[3]) == 0
    states = [tuple(r) for r in history.read().collect()]
    assert len(states) == 5
    for day, rows in zip(days, deliveries):
        in_force = sorted((i, a, b or repr(b)) for i, start, end, a, b in states if start <= day and (end is None or end > day))
        assert in_force == sorted((i, a, b or repr(b)) for i, a, b in rows if i)
    for rows, day in ((frames[0], days[3]), (frames[3], days[1])):
        with pytest.raises(ValueError, match="already holds"):
            history.add(rows, day)
