"""Readings are spread over as many tasks as their table needs."""

import pytest

from tidewise.plans import sensors
from tidewise.sources import tables

from .conftest import sf_dir


@pytest.mark.parametrize("query", [sensors.sliding_room_temperature, sensors.warmest_room_per_window])
def test_tasks_follow_the_table(spark, monkeypatch, query):
    monkeypatch.setattr(tables, "TASK_BYTES", 20_000)
    tasks = tables.tasks_for(spark, sf_dir(), "sensor_readings")
    assert tasks > 20
    plan = query(spark, sf_dir())._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning(" in line]
    assert f", {tasks})" in shuffles[-1] and "reading_id" not in shuffles[-1]
    rooms = [line for line in shuffles if "room" in line]
    assert len(rooms) == 2 and all(f", {tasks})" in line for line in rooms)  # readings, then their windows
