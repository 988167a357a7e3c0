"""The term history tells every past export from the states it keeps."""

from __future__ import annotations

import datetime as dt

import pytest

from builders import T, frame, term
from renewcast.sources.history import as_exported, read_history, take_export

DAYS = [dt.date(2021, month, 1) for month in (6, 7, 8, 9)]


def _exports(spark):
    start, end = T(2021, 5, 1), T(2021, 8, 15)
    kept, cancelled = term(1, 1, start, end), term(2, 2, start, end)
    ended = cancelled | {"cancelled_at": T(2021, 6, 20)}
    # Term 2 is cancelled, then restored; term 3 appears, is missing once and comes back; the last export is empty.
    late = term(3, None, start, None)
    return [frame(spark, "user_subscriptions", rows) for rows in ([kept, cancelled, late], [kept, ended], [kept, cancelled, late], [])]


def test_states_and_past_exports(spark, scratch):
    table, exports = scratch + "/history", _exports(spark)
    for day, export in zip(DAYS, exports):
        take_export(export, table, day)
    history = read_history(spark, table)
    june, july, august, september = DAYS
    assert sorted((r.id, r.valid_from, r.valid_to) for r in history.collect()) == [
        (1, june, september), (2, june, july), (2, july, august), (2, august, september), (3, june, july), (3, august, september)]
    for day, export in zip(DAYS, exports):
        stood = as_exported(history, day)
        assert stood.exceptAll(export).count() == 0 and export.exceptAll(stood).count() == 0


def test_only_the_latest_export_may_come_again(spark, scratch):
    table, exports = scratch + "/history", _exports(spark)
    take_export(exports[0], table, DAYS[0])
    take_export(exports[1], table, DAYS[1])
    before = sorted(read_history(spark, table).collect(), key=str)
    take_export(exports[1], table, DAYS[1])
    assert sorted(read_history(spark, table).collect(), key=str) == before
    # A corrected export takes the place of the first attempt.
    take_export(exports[0], table, DAYS[1])
    assert {(r.id, r.valid_from, r.valid_to) for r in read_history(spark, table).collect()} == {(i, DAYS[0], None) for i in (1, 2, 3)}
    with pytest.raises(ValueError):
        take_export(exports[0], table, DAYS[0])
